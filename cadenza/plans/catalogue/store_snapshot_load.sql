SELECT 'invoice_line' AS table_name, count(*) AS rows_read, count(DISTINCT invoice_line_id) AS rows_written, count(invoice_line_id) - count(DISTINCT invoice_line_id) AS superseded_rows, count(*) - count(invoice_line_id) AS null_key_rows FROM invoice_line
UNION ALL
SELECT 'invoice' AS table_name, count(*) AS rows_read, count(DISTINCT invoice_id) AS rows_written, count(invoice_id) - count(DISTINCT invoice_id) AS superseded_rows, count(*) - count(invoice_id) AS null_key_rows FROM invoice
UNION ALL
SELECT 'store_customer' AS table_name, count(*) AS rows_read, count(customer_id) AS rows_written, count(customer_id) - count(customer_id) AS superseded_rows, count(*) - count(customer_id) AS null_key_rows FROM store_customer
UNION ALL
SELECT 'track' AS table_name, count(*) AS rows_read, count(track_id) AS rows_written, count(track_id) - count(track_id) AS superseded_rows, count(*) - count(track_id) AS null_key_rows FROM track
UNION ALL
SELECT 'album' AS table_name, count(*) AS rows_read, count(album_id) AS rows_written, count(album_id) - count(album_id) AS superseded_rows, count(*) - count(album_id) AS null_key_rows FROM album
UNION ALL
SELECT 'artist' AS table_name, count(*) AS rows_read, count(artist_id) AS rows_written, count(artist_id) - count(artist_id) AS superseded_rows, count(*) - count(artist_id) AS null_key_rows FROM artist
UNION ALL
SELECT 'genre' AS table_name, count(*) AS rows_read, count(genre_id) AS rows_written, count(genre_id) - count(genre_id) AS superseded_rows, count(*) - count(genre_id) AS null_key_rows FROM genre
UNION ALL
SELECT 'media_type' AS table_name, count(*) AS rows_read, count(media_type_id) AS rows_written, count(media_type_id) - count(media_type_id) AS superseded_rows, count(*) - count(media_type_id) AS null_key_rows FROM media_type
UNION ALL
SELECT 'employee' AS table_name, count(*) AS rows_read, count(employee_id) AS rows_written, count(employee_id) - count(employee_id) AS superseded_rows, count(*) - count(employee_id) AS null_key_rows FROM employee
UNION ALL
SELECT 'playlist' AS table_name, count(*) AS rows_read, count(playlist_id) AS rows_written, count(playlist_id) - count(playlist_id) AS superseded_rows, count(*) - count(playlist_id) AS null_key_rows FROM playlist
UNION ALL
SELECT 'playlist_track' AS table_name, count(*) AS rows_read, count(playlist_id) AS rows_written, count(playlist_id) - count(playlist_id) AS superseded_rows, count(*) - count(playlist_id) AS null_key_rows FROM playlist_track
