-- Sets of columns without a value, and the flats that lack exactly these.
WITH marked AS (
    SELECT list_filter([
                    CASE WHEN listing_id IS NULL THEN 'listing_id' END,
                    CASE WHEN first_day_exposition IS NULL THEN 'first_day_exposition' END,
                    CASE WHEN last_price IS NULL OR isnan(last_price) THEN 'last_price' END,
                    CASE WHEN total_area IS NULL OR isnan(total_area) THEN 'total_area' END,
                    CASE WHEN living_area IS NULL OR isnan(living_area) THEN 'living_area' END,
                    CASE WHEN kitchen_area IS NULL OR isnan(kitchen_area) THEN 'kitchen_area' END,
                    CASE WHEN rooms IS NULL THEN 'rooms' END,
                    CASE WHEN floor IS NULL THEN 'floor' END,
                    CASE WHEN floors_total IS NULL THEN 'floors_total' END,
                    CASE WHEN ceiling_height IS NULL OR isnan(ceiling_height) THEN 'ceiling_height' END,
                    CASE WHEN balcony IS NULL THEN 'balcony' END,
                    CASE WHEN locality_name IS NULL THEN 'locality_name' END,
                    CASE WHEN city_centers_nearest IS NULL OR isnan(city_centers_nearest) THEN 'city_centers_nearest' END,
                    CASE WHEN town_distance IS NULL OR isnan(town_distance) THEN 'town_distance' END,
                    CASE WHEN parks_nearest IS NULL OR isnan(parks_nearest) THEN 'parks_nearest' END,
                    CASE WHEN ponds_nearest IS NULL OR isnan(ponds_nearest) THEN 'ponds_nearest' END,
                    CASE WHEN days_exposition IS NULL OR isnan(days_exposition) THEN 'days_exposition' END,
                    CASE WHEN total_images IS NULL THEN 'total_images' END], lambda name: name IS NOT NULL) AS names
    FROM flats
)
SELECT array_to_string(names, ',') AS missing, len(names)::INT AS columns_missing, COUNT(*) AS flats,
       COUNT(*) / (SUM(COUNT(*)) OVER ())::DOUBLE AS share
FROM marked GROUP BY names
