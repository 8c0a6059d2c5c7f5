SELECT DATE '2025-09-18' AS as_of, DATE '2025-09-18' AS payments_as_of, DATE '2025-09-01' AS first_day,
       TIMESTAMP 'infinity' AS known_before
