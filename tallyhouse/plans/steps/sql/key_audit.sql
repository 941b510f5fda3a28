-- uses: table_audits
SELECT table_name, n_rows, n_keys FROM table_audits
