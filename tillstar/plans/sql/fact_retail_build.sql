-- The fact_retail table of the star.
SELECT * FROM fact_retail
