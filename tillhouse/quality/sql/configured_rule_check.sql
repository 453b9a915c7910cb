-- The violations of each configured rule.
WITH cells AS (
    SELECT *, CASE WHEN regexp_full_match(trimmed, '[+-]?\d{1,7}(\.\d{1,9})?') THEN trimmed::DECIMAL(16, 9) END
        AS number
    FROM {{export_cells}}
), rules AS (
    SELECT *, column_name IN {{export_columns}}
              AND (check_kind = 'required'
                   OR check_kind IN ('minimum', 'maximum', 'max_length') AND threshold IS NOT NULL) AS is_usable
    FROM quality_rules
), broken AS (
    SELECT rule_id, count(*) AS violations
    FROM rules JOIN cells USING (column_name)
    WHERE CASE check_kind WHEN 'required' THEN coalesce(trimmed, '') = ''
                          WHEN 'minimum' THEN number < threshold
                          WHEN 'maximum' THEN number > threshold
                          WHEN 'max_length' THEN length(value) > threshold END
    GROUP BY 1
)
SELECT rule_id, rule_action, is_usable, if(is_usable, coalesce(violations, 0), NULL) AS violations
FROM rules LEFT JOIN broken USING (rule_id)
