SELECT * FROM dim_restaurants_merge
