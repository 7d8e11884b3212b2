WITH cur AS (
    SELECT * FROM invoice
    QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY recorded_at DESC) = 1
), line AS (
    SELECT DISTINCT * FROM invoice_line
)
SELECT l.invoice_line_id, l.invoice_id, i.invoice_date, i.customer_id, c.country AS home_country,
       i.billing_city, i.billing_state, i.billing_country, l.track_id, t.name AS track_name,
       t.album_id, a.title AS album_title, a.artist_id, r.name AS artist_name, t.genre_id,
       g.name AS genre_name, m.name AS media_type_name, l.quantity, l.unit_price,
       t.unit_price AS list_price,
       CAST(l.unit_price * l.quantity AS DECIMAL(38,2)) AS paid_revenue,
       CAST(t.unit_price * l.quantity AS DECIMAL(38,2)) AS list_revenue
FROM line l
LEFT JOIN cur i USING (invoice_id)
LEFT JOIN store_customer c ON c.customer_id = i.customer_id
LEFT JOIN track t ON t.track_id = l.track_id
LEFT JOIN album a ON a.album_id = t.album_id
LEFT JOIN artist r ON r.artist_id = a.artist_id
LEFT JOIN genre g ON g.genre_id = t.genre_id
LEFT JOIN media_type m ON m.media_type_id = t.media_type_id
