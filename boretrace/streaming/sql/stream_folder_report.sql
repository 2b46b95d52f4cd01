-- The averages of every folder with a readable file, with columns taken by name.
-- uses: folder_averages
SELECT * EXCLUDE (by_position) FROM folder_averages WHERE NOT by_position AND file_count > 0
