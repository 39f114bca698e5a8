SELECT CAST((2 * 10000 * count_if(gasoline_consumption IS NULL) + count(*)) // (2 * count(*)) / 100.0 AS DECIMAL(5,2))
       AS nulls_percentage_gasoline_consumption
FROM model_dim
