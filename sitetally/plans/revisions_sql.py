"""The row-level diff from ``old_bundle`` to ``new_bundle`` in plain DuckDB SQL."""

from sitetally.operators.measures import OVERVIEW_MEASURES

BUNDLE_CHANGES = f"""
SELECT file_name, brand, month_of_year, device, medium, source, campaign, ad_content, page,
       page_title,
       CASE sum(sign) WHEN 1 THEN 'added' WHEN -1 THEN 'removed' ELSE 'altered' END AS change,
       max(indication) FILTER (sign = -1) AS old_indication,
       max(indication) FILTER (sign = 1) AS new_indication,
       {", ".join(f"sum(sign * {name})::BIGINT AS {name}_change" for name in OVERVIEW_MEASURES)}
FROM (SELECT 1 AS sign, * FROM (FROM new_bundle EXCEPT FROM old_bundle)
      UNION ALL SELECT -1, * FROM (FROM old_bundle EXCEPT FROM new_bundle))
GROUP BY ALL"""
