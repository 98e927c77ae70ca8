-- The 10 most played tracks among the listeners of each country.
WITH valid AS (SELECT * FROM listens WHERE user_id IS NOT NULL AND ts IS NOT NULL AND track_id IS NOT NULL), keyed AS (
  SELECT v.track_id, lower(regexp_replace(l.country, '^\s+|\s+$', '', 'g')) AS country_key
  FROM valid v JOIN listeners l USING (user_id)
), counted AS (
  SELECT country_key, track_id, count(*) AS plays FROM keyed
  WHERE country_key IS NOT NULL AND country_key <> '' GROUP BY 1, 2
)
SELECT country_key, rank, track_id, plays FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY country_key ORDER BY plays DESC, track_id) AS INTEGER) AS rank
  FROM counted
) WHERE rank <= 10
