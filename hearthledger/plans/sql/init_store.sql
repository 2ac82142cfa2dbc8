-- uses: high_water_marks
FROM high_water_marks
UNION ALL
VALUES ('tr_version', 2, NULL, NULL), ('tr_type', 2, NULL, NULL), ('tr_category', 6, NULL, NULL)
