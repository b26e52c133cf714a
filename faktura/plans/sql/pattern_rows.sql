-- Prepared sheet lines whose traffic light is 1, 2 or 3, with target = light.
SELECT *, light AS target FROM ({{prepared_sheets}}) WHERE light IN (1, 2, 3)
