"""DuckDB reference SQL for the invoice queries."""

from shelfkin.plans.inputs_sql import COMPLETE_LINES

INVOICE_NULL_PROFILE = """
    UNPIVOT (SELECT count(*) - count(COLUMNS(* EXCLUDE line_id)) FROM invoice_lines)
    ON COLUMNS(*) INTO NAME column_name VALUE null_count"""

INVOICE_OVERVIEW = f"""
    SELECT (SELECT count(*) FROM invoice_lines) AS line_count,
           (SELECT count(*) FROM (DESCRIBE invoice_lines))::INT AS column_count,
           count(*) AS complete_lines, count(DISTINCT stock_code) AS products, count(DISTINCT customer_id) AS customers
    FROM ({COMPLETE_LINES})"""

PREVIEW_INVOICES = "SELECT * FROM invoice_lines ORDER BY line_id LIMIT 5"

PRODUCT_DESCRIPTION_LISTS = f"""
    SELECT stock_code, list(description ORDER BY last_line) AS descriptions, sum(lines)::BIGINT AS line_count
    FROM (SELECT stock_code, description, max(line_id) AS last_line, count(*) AS lines
          FROM ({COMPLETE_LINES}) GROUP BY ALL)
    GROUP BY stock_code"""

FEATURE_KEY_VIOLATIONS = """
    SELECT invoice_no, stock_code, count(*) AS line_count,
           if(invoice_no ISNULL OR stock_code ISNULL, 'null_key', 'repeated_key') AS problem
    FROM invoice_lines GROUP BY invoice_no, stock_code HAVING problem = 'null_key' OR line_count > 1"""

PURCHASE_SEQUENCES = f"""
    SELECT customer_id,
           row_number() OVER (PARTITION BY customer_id ORDER BY purchased_at NULLS FIRST, line_id) AS purchase_no,
           line_id, stock_code, purchased_at
    FROM ({COMPLETE_LINES})"""
