SELECT * FROM dim_brands
