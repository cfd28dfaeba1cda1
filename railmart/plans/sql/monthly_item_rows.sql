-- Reconciliation items of one run per calendar month of 2026 (all providers), keyed by (period_start, ref_id).
-- A CTE fragment; statements that need it start with WITH and include it (after the current tables).
h AS (
  SELECT date_trunc('month', purchase_date) AS period_start, plat_trade_no AS ref_id, min(order_no) AS hrts_order_no, CAST(count(*) AS INTEGER) AS hrts_ticket_count,
    min(ticketing_station) AS hrts_station, min(payment_gateway) AS hrts_gateway, min(ticketing_channel) AS hrts_channel,
    CAST(sum(after_tax_price) AS DECIMAL(22,2)) AS hrts_amount, min(purchase_date) AS hrts_purchase_date,
    min(try_strptime(strftime(purchase_date, '%Y-%m-%d') || ' ' || coalesce(purchase_time, '00:00:00'), '%Y-%m-%d %H:%M:%S')) AS hrts_trade_time
  FROM current_sales
  WHERE purchase_date BETWEEN DATE '2026-01-01' AND DATE '2026-12-31' AND plat_trade_no <> ''
  GROUP BY 1, 2),
m AS (
  SELECT date_trunc('month', middleware_transaction_time) AS period_start, business_serial_number AS ref_id, middleware_serial_number AS mw_order_id,
    CASE WHEN coalesce(payment_gateway, '') = '' THEN payment_channel ELSE payment_gateway END AS mw_channel,
    transaction_amount AS mw_amount, CAST(processing_fee + additional_vat AS DECIMAL(15,2)) AS mw_fee,
    settlement_amount AS mw_settlement_amount, middleware_transaction_time AS mw_transaction_time,
    CAST(middleware_transaction_time AS DATE) AS mw_date
  FROM current_middleware
  WHERE middleware_transaction_time >= TIMESTAMP '2026-01-01 00:00:00' AND middleware_transaction_time <= TIMESTAMP '2026-12-31 23:59:59'
    AND NOT (CAST(middleware_transaction_time AS DATE) = last_day(middleware_transaction_time)
             AND middleware_transaction_time > CAST(CAST(middleware_transaction_time AS DATE) AS TIMESTAMP) + INTERVAL 86399 SECOND)
    AND business_serial_number <> ''),
settlements AS (
  SELECT reference AS ref_id, 'Xendit' AS provider, 0 AS prio,
    coalesce(nullif(channel_name, ''), nullif(channel, ''), 'Virtual Account') AS payment_channel, transaction_id AS pg_trx_id,
    amount AS pg_gross_amount, CAST(total_fee + total_vat AS DECIMAL(15,2)) AS pg_fee_amount, net_amount AS pg_net_amount,
    settlement_status AS pg_settlement_status, payment_date AS pg_payment_time
  FROM current_xendit
  UNION ALL
  SELECT trx_invoice, 'Finnet', 1, coalesce(nullif(payment_channel, ''), nullif(sof_desc, ''), 'Finpay'), trx_invoice,
    trx_amount, CAST(trx_amount - trx_amount_settle AS DECIMAL(15,2)), trx_amount_settle, payment_status, payment_at_dt
  FROM current_finnet
  UNION ALL
  SELECT coalesce(nullif(qris_transaction_id, ''), nullif(transaction_id, '')), 'Doku QR', 2, coalesce(nullif(issuer_name, ''), 'QRIS'),
    transaction_id, amount, CAST(0 AS DECIMAL(15,2)), amount, status, transaction_date
  FROM current_doku_qr
  UNION ALL
  SELECT invoice_number, 'Doku All', 3, coalesce(nullif(payment_method, ''), nullif(payment_type, ''), 'All Channels'),
    invoice_number, amount, CAST(0 AS DECIMAL(15,2)), amount, status, transaction_date
  FROM current_doku_all),
p_ranked AS (
  SELECT *, date_trunc('month', pg_payment_time) AS period_start,
    row_number() OVER (PARTITION BY date_trunc('month', pg_payment_time), ref_id ORDER BY prio, pg_payment_time, pg_trx_id) AS r
  FROM settlements
  WHERE pg_payment_time >= TIMESTAMP '2026-01-01 00:00:00' AND pg_payment_time <= TIMESTAMP '2026-12-31 23:59:59'
    AND NOT (CAST(pg_payment_time AS DATE) = last_day(pg_payment_time)
             AND pg_payment_time > CAST(CAST(pg_payment_time AS DATE) AS TIMESTAMP) + INTERVAL 86399 SECOND)
    AND ref_id <> ''),
p AS (SELECT *, CAST(pg_payment_time AS DATE) AS pg_date FROM p_ranked WHERE r = 1),
refs AS (SELECT period_start, ref_id FROM h UNION SELECT period_start, ref_id FROM m UNION SELECT period_start, ref_id FROM p),
joined AS (
  SELECT refs.period_start, refs.ref_id, h.ref_id IS NOT NULL AS has_hrts, m.ref_id IS NOT NULL AS has_mw, p.ref_id IS NOT NULL AS has_pg,
    h.hrts_order_no, h.hrts_ticket_count, h.hrts_station, h.hrts_gateway, h.hrts_channel, h.hrts_amount, h.hrts_purchase_date,
    h.hrts_trade_time, m.mw_order_id, m.mw_channel, m.mw_amount, m.mw_fee, m.mw_settlement_amount, m.mw_transaction_time,
    m.mw_date, p.provider, p.payment_channel, p.pg_trx_id, p.pg_gross_amount, p.pg_fee_amount, p.pg_net_amount,
    p.pg_settlement_status, p.pg_payment_time, p.pg_date,
    CAST(coalesce(h.hrts_amount, 0) AS DECIMAL(22,2)) AS hrts0, CAST(coalesce(p.pg_gross_amount, 0) AS DECIMAL(22,2)) AS gross0,
    upper(p.pg_settlement_status) IN ('SETTLED', 'CAPTURED', 'PAID', 'SUCCESS') AS settled
  FROM refs LEFT JOIN h USING (period_start, ref_id) LEFT JOIN m USING (period_start, ref_id) LEFT JOIN p USING (period_start, ref_id)),
month_items AS (
  SELECT CAST(period_start AS DATE) AS period_start, ref_id AS golden_reference,
    CASE WHEN has_hrts AND has_pg AND settled AND abs(hrts0 - gross0) <= 100 THEN 'MATCH_CLEAN'
         WHEN has_hrts AND has_pg AND settled THEN 'DISPUTE_AMOUNT_MISMATCH'
         WHEN has_hrts AND has_pg THEN 'MATCH_PENDING'
         WHEN has_hrts THEN 'DISPUTE_UNSETTLED'
         WHEN has_pg THEN 'DISPUTE_ORPHAN_PAID'
         ELSE 'MW_ORPHAN' END AS recon_status,
    coalesce(pg_date, mw_date, hrts_purchase_date, CAST(period_start AS DATE)) AS transaction_date,
    coalesce(nullif(provider, ''), nullif(mw_channel, ''), nullif(hrts_gateway, ''), 'Unknown') AS provider,
    coalesce(nullif(payment_channel, ''), nullif(mw_channel, ''), nullif(hrts_channel, ''), '-') AS payment_channel,
    has_hrts, hrts_order_no, coalesce(hrts_ticket_count, 0) AS hrts_ticket_count, hrts_station,
    CAST(hrts0 AS DECIMAL(15,2)) AS hrts_amount, hrts_trade_time, has_mw, mw_order_id, mw_channel,
    CAST(coalesce(mw_amount, 0) AS DECIMAL(15,2)) AS mw_amount, CAST(coalesce(mw_fee, 0) AS DECIMAL(15,2)) AS mw_fee,
    CAST(coalesce(mw_settlement_amount, 0) AS DECIMAL(15,2)) AS mw_settlement_amount, mw_transaction_time, has_pg, pg_trx_id,
    CAST(gross0 AS DECIMAL(15,2)) AS pg_gross_amount, CAST(coalesce(pg_fee_amount, 0) AS DECIMAL(15,2)) AS pg_fee_amount,
    CAST(coalesce(pg_net_amount, 0) AS DECIMAL(15,2)) AS pg_net_amount, pg_settlement_status, pg_payment_time,
    CAST(CASE WHEN has_hrts AND has_pg THEN hrts0 - gross0 WHEN has_hrts THEN hrts0 WHEN has_pg THEN -gross0 ELSE 0 END
         AS DECIMAL(15,2)) AS amount_variance,
    'UNRESOLVED' AS resolution_status
  FROM joined)
