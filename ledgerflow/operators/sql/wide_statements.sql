-- One row per normalized statement column with all its line items in a map.
SELECT table_name, col_pos, max(cik) AS cik, max(filing_number) AS filing_number,
       max(short_name) AS short_name, max(period_label) AS period_label, max(date) AS date,
       max(duration_months) AS duration_months,
       map_from_entries(list(struct_pack(k := metric, v := value_text))) AS items,
       CAST(count(*) AS INTEGER) AS n_items
FROM (SELECT DISTINCT * FROM statement_facts) f
GROUP BY table_name, col_pos
