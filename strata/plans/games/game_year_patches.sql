-- Every game whose title has a corrected year, with the year before and after.
WITH corrections AS (
    SELECT name, arg_max(corrected_year, game_id) AS new_year
    FROM games WHERE name IS NOT NULL AND corrected_year IS NOT NULL GROUP BY name
)
SELECT game_id, name, platform, year_of_release AS old_year, new_year, year_of_release IS DISTINCT FROM new_year AS changed
FROM games JOIN corrections USING (name)
