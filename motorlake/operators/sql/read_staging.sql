SELECT id, auto, gasoline_consumption, price, date, person_name, phone, discount, brand_origin FROM staging_sales
