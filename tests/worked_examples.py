"""Two small synthetic examples with hand-calculated results. CSV whitespace is significant."""

from __future__ import annotations

from datetime import date
from pathlib import Path

from tillworks.config import FlowConfig, RetryPolicy
from tillworks.schemas import QualityPolicy

FILES = {
    "transactions": """\
transaction_id,household_id,product_id,store_id,transaction_date,quantity,sales_amount
T01,H1,P1,,2025-01-04,2,5.00
T02,H1,P2,S2,01/04/2025,1,3.50
T03,H1,P1,S3,2025-01-04 18:30:00,1,2.00
T01,H1,P2,S9,2025-01-05,9,99.00
T04,H1,P3,S10,2025-01-06,-1,-4.00
T05,H2,P1,S1,not-a-date,1,2.50
T05,H2,P1,S1,2025-01-07,1,2.50
T06,NA,P1,S1,2025-01-07,1,2.50
T07, H2 ,P9,S1,2025/01/05,3,
T08,H9,P4,,2025-01-08,1,6.00
" T08",H9,P2,,2025-01-08,2,8.00
""",
    "products": """\
product_id,product_name,department,category,brand,unit_price
P1,Milk, dairy ,milk,acme,2.50
P2,Bread,Bakery,bread,acme,4.00
P1,Milk again,other,other,other,9.99
P3,Coupon,,misc,acme,-1.00
P4,,produce,fruit,acme,6.00
""",
    "households": """\
household_id,loyalty_tier,household_size,zip_code
H1, gold ,3,01234
H2,silver,0,45202
H1,bronze,9,99999
H3,bronze,2,45203
""",
    "order_lines": """\
order_id,household_id,product_id,quantity,price,discount,timestamp
O1,H1,P1,2,3.00,0.00,2025-01-04 09:00:00
O1,H1,P2,1,4.00,0.00,2025-01-04 09:00:00
O2,H1,P1,6,3.00,3.00,2025-01-05 23:59:59
O3,H1,P1,4,3.00,0.00,2025-01-06 00:00:00
O4,H2,P3,1,2.00,2.50,2025-01-06 12:00:00
""",
    "catalog": """\
product_id,name,category,subcategory,brand
P1,Milk,DAIRY,MILK,ACME
P2,Bread,BAKERY,LOAF,ACME
P3,Yogurt,DAIRY,YOGURT,ACME
""",
}

SAT, SUN, MON, WED = (date(2025, 1, day) for day in (4, 5, 6, 8))

# transaction_id, household_id, store_id, transaction_date, quantity, sales_amount, department,
# line_total, day_of_week, basket_id
LINES = [
    ("T01", "H1", None, SAT, 2, 5.0, "DAIRY", 5.0, "Saturday", "H1_2025-01-04"),
    ("T02", "H1", "S2", SAT, 1, 3.5, "BAKERY", 4.0, "Saturday", "H1_2025-01-04"),
    ("T03", "H1", "S3", SAT, 1, 2.0, "DAIRY", 2.5, "Saturday", "H1_2025-01-04"),
    ("T04", "H1", "S10", MON, 0, 0.0, None, 0.0, "Monday", "H1_2025-01-06"),
    ("T07", "H2", "S1", SUN, 3, None, None, None, "Sunday", "H2_2025-01-05"),
    ("T08", "H9", None, WED, 1, 6.0, None, None, "Wednesday", "H9_2025-01-08"),
    ("T08", "H9", None, WED, 2, 8.0, "BAKERY", 8.0, "Wednesday", "H9_2025-01-08"),
]
BASKETS = [
    ("H1_2025-01-04", "H1", SAT, "S2", 4, 2, 10.5, 3.5, 2, 2),
    ("H1_2025-01-06", "H1", MON, "S10", 0, 1, 0.0, 0.0, 0, 1),
    ("H2_2025-01-05", "H2", SUN, "S1", 3, 1, 0.0, None, 0, 0),
    ("H9_2025-01-08", "H9", WED, None, 3, 2, 14.0, 7.0, 1, 1),
]
HOUSEHOLDS = [
    ("H1", 2, 10.5, 2.0, 5.25, "S10", SAT, MON, 2, "GOLD", 3),
    ("H2", 1, 0.0, 3.0, 0.0, "S1", SUN, SUN, 0, "SILVER", 1),
    ("H9", 1, 14.0, 3.0, 14.0, None, WED, WED, 0, None, None),
]
FACTS = [
    ("O1", "H1", "P1", 2, 3.0, 0.0, SAT, 6.0),
    ("O1", "H1", "P2", 1, 4.0, 0.0, SAT, 4.0),
    ("O2", "H1", "P1", 6, 3.0, 3.0, SUN, 15.0),
    ("O3", "H1", "P1", 4, 3.0, 0.0, MON, 12.0),
    ("O4", "H2", "P3", 1, 2.0, 2.5, MON, -0.5),
]
WEEKLY = [
    ("H1", date(2024, 12, 30), 25.0, 2, 9, 4.5, 2),
    ("H1", MON, 12.0, 1, 4, 4.0, 1),
    ("H2", MON, -0.5, 1, 1, 1.0, 1),
]
LIFT = [
    ("P1", 1, 2, 6.0, 3.0, 1.0, 6.0),
    ("P2", 0, 1, None, 1.0, None, None),
    ("P3", 1, 0, 1.0, None, None, None),
]

LENIENT_POLICY = QualityPolicy(min_row_count=1, max_null_pct=0.5, max_duplicate_pct=0.5)


def write_example(base_dir: Path) -> FlowConfig:
    """Write the five CSV files and return a config with quality checks relaxed so they pass."""
    (base_dir / "raw").mkdir()
    for dataset, content in FILES.items():
        (base_dir / "raw" / f"{dataset}.csv").write_text(content)
    return FlowConfig(
        str(base_dir / "raw"),
        str(base_dir / "warehouse"),
        quality=LENIENT_POLICY,
        retry=RetryPolicy(delay_seconds=0),
    )
