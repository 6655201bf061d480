{typed_actions},
acts AS (SELECT * FROM typed WHERE session_id IS NOT NULL)
