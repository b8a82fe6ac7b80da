WITH living AS (SELECT avg(total_area / living_area) AS r FROM flats WHERE living_area > 0),
kitchen AS (SELECT rooms, avg(total_area / kitchen_area) AS r FROM flats WHERE kitchen_area > 0 GROUP BY rooms),
clean AS (
    SELECT listing_id, first_day_exposition, last_price, total_area,
           CASE WHEN coalesce(living_area, 0) = 0 THEN round_even(total_area / living.r, 1) ELSE living_area END
               AS living_area,
           CASE WHEN coalesce(kitchen_area, 0) = 0 THEN round_even(total_area / kitchen.r, 1) ELSE kitchen_area END
               AS kitchen_area,
           f.rooms, CASE WHEN ceiling_height BETWEEN 2.5 AND 4.5 THEN ceiling_height END AS ceiling_height,
           CASE WHEN locality_name IN ('settlement Murvo', 'settl. Murvo') THEN 'Murvo' ELSE locality_name END
               AS locality_name,
           coalesce(town_distance, city_centers_nearest) AS city_centers_nearest,
           coalesce(parks_nearest, ponds_nearest) AS parks_nearest,
           CASE WHEN floor = 1 THEN 'first' WHEN floor = floors_total THEN 'last' ELSE 'other' END AS floor_class,
           round_even(last_price / (1000 * total_area), 0) AS price_per_metre
    FROM flats f CROSS JOIN living LEFT JOIN kitchen ON f.rooms = kitchen.rooms)
SELECT * FROM clean
WHERE total_area < 550 AND last_price < 200000000 AND price_per_metre < 600
  AND round_even(100 * living_area / total_area, 0) > 30
  AND CASE WHEN locality_name = 'Port Velden' THEN price_per_metre > 40 ELSE price_per_metre < 200 END
