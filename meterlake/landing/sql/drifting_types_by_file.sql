SELECT folder, file_path, column_name, dtype
FROM drifting JOIN selected USING (folder) LEFT JOIN column_types USING (file_path, column_name)
