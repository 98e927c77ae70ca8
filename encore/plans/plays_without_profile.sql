-- Listeners with valid plays and no profile.
WITH valid AS (SELECT * FROM listens WHERE user_id IS NOT NULL AND ts IS NOT NULL AND track_id IS NOT NULL)
SELECT user_id, count(*) AS plays FROM valid
WHERE user_id NOT IN (SELECT user_id FROM listeners) GROUP BY user_id
