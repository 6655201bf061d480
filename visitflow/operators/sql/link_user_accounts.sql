-- Expected result of link_user_accounts, in DuckDB SQL over the raw tables.
WITH RECURSIVE {session_actions},
pairs AS (SELECT DISTINCT session_id, user_id FROM acts WHERE user_id IS NOT NULL),
links AS (SELECT DISTINCT a.user_id, b.user_id AS other FROM pairs a JOIN pairs b USING (session_id)),
reached AS (
  SELECT user_id, user_id AS other FROM pairs
  UNION
  SELECT r.user_id, l.other FROM reached r JOIN links l ON r.other = l.user_id
),
groups AS (SELECT user_id, min(other) AS group_id, count(*) AS group_size FROM reached GROUP BY user_id),
sessions AS (SELECT group_id, count(DISTINCT session_id) AS session_count FROM pairs JOIN groups USING (user_id) GROUP BY group_id)
SELECT user_id, group_id, group_size, session_count FROM groups JOIN sessions USING (group_id)
