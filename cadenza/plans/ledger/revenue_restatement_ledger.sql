WITH versions AS (
    SELECT DISTINCT invoice_id, recorded_at, total,
           CAST(date_trunc('month', recorded_at) AS DATE) AS booked_month,
           CAST(date_trunc('month', invoice_date) AS DATE) AS invoice_month
    FROM invoice
), chained AS (
    SELECT *, row_number() OVER w AS n, lag(total) OVER w AS old_total,
           lag(invoice_month) OVER w AS old_month
    FROM versions WINDOW w AS (PARTITION BY invoice_id ORDER BY recorded_at)
), entries AS (
    SELECT booked_month, invoice_month, (n = 1)::INT AS fresh, (n > 1)::INT AS later, total AS amount
    FROM chained
    UNION ALL
    SELECT booked_month, old_month, 0, 0, -old_total FROM chained WHERE n > 1
)
SELECT booked_month, invoice_month, CAST(sum(fresh) AS BIGINT) AS new_invoices,
       CAST(sum(later) AS BIGINT) AS corrections, CAST(sum(amount) AS DECIMAL(38,2)) AS amount
FROM entries GROUP BY booked_month, invoice_month
