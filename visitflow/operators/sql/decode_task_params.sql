-- Expected result of decode_task_params, in DuckDB SQL over the raw tables.
WITH raw_params AS (
  SELECT task_id, task_param,
    coalesce(json_valid(task_param) AND regexp_matches(task_param, '^\s*\{'), false) AS is_object,
    nullif(json_extract_string(CASE WHEN json_valid(task_param) THEN task_param END, '$.startDate[0]'), '') AS r_start_date,
    nullif(json_extract_string(CASE WHEN json_valid(task_param) THEN task_param END, '$.endDate[0]'), '') AS r_end_date,
    nullif(json_extract_string(CASE WHEN json_valid(task_param) THEN task_param END, '$.startAge[0]'), '') AS r_start_age,
    nullif(json_extract_string(CASE WHEN json_valid(task_param) THEN task_param END, '$.endAge[0]'), '') AS r_end_age,
    nullif(json_extract_string(CASE WHEN json_valid(task_param) THEN task_param END, '$.professionals[0]'), '') AS r_professionals,
    nullif(json_extract_string(CASE WHEN json_valid(task_param) THEN task_param END, '$.cities[0]'), '') AS r_cities,
    nullif(json_extract_string(CASE WHEN json_valid(task_param) THEN task_param END, '$.sex[0]'), '') AS r_sex,
    nullif(json_extract_string(CASE WHEN json_valid(task_param) THEN task_param END, '$.keywords[0]'), '') AS r_keywords,
    nullif(json_extract_string(CASE WHEN json_valid(task_param) THEN task_param END, '$.categoryIds[0]'), '') AS r_category_ids
  FROM analysis_task
),
typed_params AS (
  SELECT task_id, task_param, is_object,
    r_start_date, r_end_date, r_start_age, r_end_age,
    CASE WHEN is_object THEN CASE WHEN regexp_full_match(r_start_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(r_start_date AS DATE) END END AS start_date,
    CASE WHEN is_object THEN CASE WHEN regexp_full_match(r_end_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(r_end_date AS DATE) END END AS end_date,
    CASE WHEN is_object AND regexp_full_match(r_start_age, '[+-]?[0-9]+') THEN try_cast(r_start_age AS INTEGER) END AS start_age,
    CASE WHEN is_object AND regexp_full_match(r_end_age, '[+-]?[0-9]+') THEN try_cast(r_end_age AS INTEGER) END AS end_age,
    CASE WHEN is_object THEN list_filter(string_split(r_professionals, ','), lambda x: x <> '') END AS professionals,
    CASE WHEN is_object THEN list_filter(string_split(r_cities, ','), lambda x: x <> '') END AS cities,
    CASE WHEN is_object THEN r_sex END AS sex,
    CASE WHEN is_object THEN list_filter(string_split(r_keywords, ','), lambda x: x <> '') END AS keywords,
    CASE WHEN is_object THEN CASE WHEN r_category_ids IS NULL THEN NULL ELSE list_filter(list_transform(string_split(r_category_ids, ','), lambda t: CASE WHEN regexp_full_match(trim(t), '[+-]?[0-9]+') THEN try_cast(trim(t) AS BIGINT) END), lambda x: x IS NOT NULL) END END AS category_ids
  FROM raw_params
),
decoded AS (
  SELECT task_id, start_date, end_date, start_age, end_age, professionals, cities, sex, keywords, category_ids,
    CASE
      WHEN task_param IS NULL THEN 'no_param'
      WHEN NOT is_object THEN 'bad_json'
      WHEN (r_start_date IS NOT NULL AND start_date IS NULL) OR (r_end_date IS NOT NULL AND end_date IS NULL) THEN 'bad_date'
      WHEN (r_start_age IS NOT NULL AND start_age IS NULL) OR (r_end_age IS NOT NULL AND end_age IS NULL) THEN 'bad_age'
    END AS error
  FROM typed_params
)
SELECT task_id,
  CASE WHEN error IS NULL THEN start_date END AS start_date,
  CASE WHEN error IS NULL THEN end_date END AS end_date,
  CASE WHEN error IS NULL THEN start_age END AS start_age,
  CASE WHEN error IS NULL THEN end_age END AS end_age,
  CASE WHEN error IS NULL THEN professionals END AS professionals,
  CASE WHEN error IS NULL THEN cities END AS cities,
  CASE WHEN error IS NULL THEN sex END AS sex,
  CASE WHEN error IS NULL THEN keywords END AS keywords,
  CASE WHEN error IS NULL THEN category_ids END AS category_ids,
  error
FROM decoded
