-- Listener profiles with tidy values and a suspect flag.
WITH t AS (
  SELECT *, lower(regexp_replace(gender, '^\s+|\s+$', '', 'g')) AS g,
         regexp_replace(regexp_replace(country, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g') AS c
  FROM listeners
), v AS (
  SELECT *, CASE WHEN g IN ('m', 'f') THEN g END AS gender_v,
         CASE WHEN age BETWEEN 13 AND 100 THEN age END AS age_v,
         CASE WHEN c <> '' THEN c END AS country_v
  FROM t
)
SELECT user_id, gender_v AS gender, CAST(age_v AS INTEGER) AS age, country_v AS country,
       lower(country_v) AS country_key, registered,
       coalesce((g <> '' AND gender_v IS NULL) OR (age IS NOT NULL AND age_v IS NULL)
                OR (c <> '' AND country_v IS NULL), false) AS suspect
FROM v
