-- The dim_branch table of the star.
SELECT * FROM dim_branch
