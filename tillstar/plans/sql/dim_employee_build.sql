-- The dim_employee table of the star.
SELECT * FROM dim_employee
