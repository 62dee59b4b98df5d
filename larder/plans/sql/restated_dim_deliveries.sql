SELECT * FROM merged_deliveries
