SELECT DISTINCT zip FROM zip_codes WHERE zip IS NOT NULL
