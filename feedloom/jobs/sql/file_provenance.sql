SELECT 'yellow' AS category, source_file, file_row, 'https://trip-records.example.org/trip-data/' || source_file AS filename FROM yellow_trips
UNION ALL SELECT 'green', source_file, file_row, 'https://trip-records.example.org/trip-data/' || source_file FROM green_trips
UNION ALL SELECT 'fhv', source_file, file_row, 'https://trip-records.example.org/trip-data/' || source_file FROM fhv_trips
UNION ALL SELECT 'fhvhv', source_file, file_row, 'https://trip-records.example.org/trip-data/' || source_file FROM fhvhv_trips
