-- The dim_time table of the star.
SELECT * FROM dim_time
