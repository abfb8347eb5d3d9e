-- The dim_product table of the star.
SELECT * FROM dim_product
