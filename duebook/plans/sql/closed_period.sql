SELECT DATE '2025-08-31' AS as_of, DATE '2025-08-31' AS payments_as_of, DATE '2025-08-01' AS first_day,
       TIMESTAMP '2025-09-01' AS known_before
