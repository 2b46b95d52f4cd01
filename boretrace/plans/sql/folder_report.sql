-- The averages of every folder, with columns taken by position.
-- uses: folder_averages
SELECT * EXCLUDE (by_position) FROM folder_averages WHERE by_position
