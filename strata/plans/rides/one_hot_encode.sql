-- Indicator columns of the two categorical ride inputs, first level dropped.
SELECT order_try_id_new,
       COALESCE((entered_by = 'reseller')::INT, 0) AS entered_by_reseller,
       COALESCE((prediction_price_type = 'upfront')::INT, 0) AS prediction_price_type_upfront,
       COALESCE((prediction_price_type = 'upfront_destination_changed')::INT, 0)
         AS prediction_price_type_upfront_destination_changed
FROM rides
