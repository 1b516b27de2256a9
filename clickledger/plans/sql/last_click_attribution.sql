SELECT * FROM credited_conversions
