"""Synthetic test feeds with deliberately corrupted values.

They are far dirtier than real feeds. Hot keys hold a third of the rows, duplicates arrive out of
order, and rows are stored in random order.
"""

from __future__ import annotations

import csv
import io
import random
from collections.abc import Sequence
from datetime import date, datetime, timedelta

from tillworks.schemas import BASKET_SCHEMAS

NULL_VALUES = (None, "", "NA", "null", "#N/A N/A", "-1.#IND")
NEAR_NULL_VALUES = (" ", " NA ", "na", "\u00a0")
PADDING = (" ", "\t", "\x1f", "\u00a0", "\u2003", "\u3000")
BAD_NUMBERS = (
    "2.0",
    "two",
    "3,49",
    "$2.99",
    "1.5d",
    "0x10",
    "1e999",
    "Infinity",
    "\t2",
    "٢",
)
BAD_DATES = (
    "2024-02-30",
    "13/13/2024",
    "2024-03-09 25:00",
    "2024-03-09T",
    "Sept 3, 2024",
    "0",
)
DATE_FORMATS = (
    "%Y-%m-%d",
    "%Y/%m/%d",
    "%Y%m%d",
    "%m/%d/%Y",
    "%m/%d/%y",
    "%b %d, %Y",
    "%d %B %Y",
)
TIME_FORMATS = (" %H:%M:%S", " %H:%M", "T%H:%M:%S-05:00", "T%H:%M:%S.750Z", "")
# Code point order for these IDs differs from UTF-16, dictionary and numeric order.
STORES = ("S1", "S2", "S10", "s3", "SＡ", "S\U0001f3ea")
LABELS = ("Dairy", "dairy", "Süßwaren", "Café, Tea", "Žito")
ZIPS = ("01234", "01234-0007", "45202", "4520")
NOTES = ('said "hi"', "two\nlines", " padded ", "\U0001f9fe" * 30, "back\\slash")

PRODUCT_IDS = [f"P{number}" for number in range(1, 15)]
HOUSEHOLD_IDS = [f"H{number}" for number in range(1, 25)]
FIRST_DAY = date(2024, 1, 25)
LAST_DELIVERY = date(2024, 6, 3)


class _DirtyDataGenerator(random.Random):
    def text(self, value: str, error_rate: float = 0.12) -> str | None:
        """Return the value, padding, nulling or blanking it with probability ``error_rate``."""
        if self.random() > error_rate:
            return value
        padded = self.choice(PADDING) + value + self.choice(("", *PADDING))
        return self.choice(
            (padded, padded, self.choice(NULL_VALUES), self.choice(NEAR_NULL_VALUES))
        )

    def skewed(self, values: Sequence[str]) -> str | None:
        """Sample a possibly corrupted value, forcing the first one a third of the time."""
        return self.text(values[0] if self.random() < 1 / 3 else self.choice(values))

    def whole(self, error_rate: float = 0.05) -> str | None:
        if self.random() < error_rate:
            return self.choice(NULL_VALUES + BAD_NUMBERS)
        return self.choice(("1", "1", "2", "3", " 2", "+4", "005", "0", "-1"))

    def amount(self, error_rate: float = 0.08) -> str | None:
        if self.random() < error_rate:
            return self.choice(NULL_VALUES + BAD_NUMBERS)
        typical = f"{self.randint(1, 900) / 100:.2f}"
        return self.choice(
            (
                typical,
                typical,
                typical,
                typical,
                ".99",
                "249e-2",
                "1.1900",
                "0",
                "-2.50",
            )
        )

    def moment(self) -> datetime:
        """Return a random timestamp; a quarter cluster around the spring DST transition."""
        if self.random() < 0.25:
            return datetime(2024, 3, 9, 23) + timedelta(minutes=15 * self.randrange(24))
        start = datetime.combine(FIRST_DAY, datetime.min.time())
        return start + timedelta(
            days=self.randrange(120), seconds=self.randrange(86400)
        )

    def written(self, event_time: datetime, error_rate: float = 0.05) -> str | None:
        if self.random() < error_rate:
            return self.choice(BAD_DATES + NULL_VALUES + ("2000-01-01", "25/02/2024"))
        timestamp_format = self.choice(DATE_FORMATS) + self.choice(TIME_FORMATS)
        return self.text(event_time.strftime(timestamp_format), error_rate)

    def delivery(self, event_time: datetime) -> date:
        lag_days = self.choice((1, 1, 1, 1, 0, -2, 9, 200))
        return min(event_time.date() + timedelta(days=lag_days), LAST_DELIVERY)

    def numbered(self, rows: list[tuple], repeat: float = 0.0) -> list[tuple]:
        """Add non-contiguous row numbers, duplicate some rows, and randomize the order."""
        numbered_rows = [(3 * index - 5, *row) for index, row in enumerate(rows)]
        numbered_rows += [row for row in numbered_rows if self.random() < repeat]
        self.shuffle(numbered_rows)
        return numbered_rows


def _generate_transaction_row(rng: _DirtyDataGenerator) -> tuple:
    event_time = rng.moment()
    transaction_id = "T0" if rng.random() < 1 / 3 else f"T{rng.randrange(1500)}"
    return (
        rng.text(transaction_id),
        rng.skewed(HOUSEHOLD_IDS),
        rng.skewed([*PRODUCT_IDS, "p1", "P99"]),
        rng.skewed(STORES),
        rng.written(event_time),
        rng.whole(),
        rng.amount(),
        rng.choice(NOTES + NULL_VALUES),
        rng.delivery(event_time),
    )


def _generate_order_rows(
    rng: _DirtyDataGenerator, order_numbers: Sequence[int], error_rate: float
) -> list[tuple]:
    rows = []
    for order_no in order_numbers:
        household_id = rng.skewed(HOUSEHOLD_IDS)
        order_time = rng.moment()
        for _ in range(60 if order_no == 0 else rng.randint(1, 6)):
            sale_time = order_time + timedelta(days=7 * (rng.random() < 0.05))
            product_id = rng.choice([*PRODUCT_IDS, "P99"])
            on_promotion = (
                sale_time.isocalendar().week // 2
                + len(product_id)
                + ord(product_id[-1])
            ) % 3 == 0
            discount = (
                rng.amount(error_rate)
                if on_promotion
                else rng.choice(("0", "0.00", "0", None))
            )
            ids = (
                rng.text(f"O{order_no}", error_rate),
                household_id,
                rng.text(product_id, error_rate),
            )
            measures = rng.whole(error_rate), rng.amount(error_rate), discount
            rows.append(
                (
                    *ids,
                    *measures,
                    rng.written(sale_time, error_rate),
                    rng.delivery(sale_time),
                )
            )
    return rows


def _generate_correction_rows(rng: _DirtyDataGenerator) -> list[tuple]:
    rows = []
    for week in range(8):
        batch = _generate_order_rows(
            rng, [rng.randrange(280) for _ in range(8)], 0.1 * (week % 2)
        )
        rows += [(*row[:-1], date(2024, 4, 1) + timedelta(weeks=week)) for row in batch]
    rng.shuffle(rows)
    valid_row = (
        "O1",
        "H2",
        "P3",
        "-1",
        "2.50",
        "",
        "2024-03-09 02:30",
        date(2024, 3, 25),
    )
    return [*rows, valid_row, valid_row]


def _generate_product_row(rng: _DirtyDataGenerator, product_id: str) -> tuple:
    labels = [rng.text(rng.choice(choices)) for choices in (LABELS, LABELS[:2], LABELS)]
    return rng.text(product_id, 0.06), rng.text(f"name of {product_id}"), *labels


def _generate_member_row(rng: _DirtyDataGenerator, household_id: str) -> tuple:
    tier = rng.skewed(("gold", "Gold", "weiß"))
    return rng.text(household_id), tier, rng.whole(), rng.skewed(ZIPS)


def _generate_csv_text(
    rng: _DirtyDataGenerator, header: Sequence[str], records: Sequence[Sequence]
) -> str:
    buffer = io.StringIO()
    quoting = rng.choice((csv.QUOTE_MINIMAL, csv.QUOTE_ALL))
    writer = csv.writer(
        buffer, lineterminator=rng.choice(("\n", "\r\n", "\n\n")), quoting=quoting
    )
    writer.writerows([header, *records])
    csv_text = buffer.getvalue()
    return rng.choice(("", "", "\ufeff")) + rng.choice(
        (csv_text, csv_text.rstrip("\r\n"))
    )


def _generate_upload_row(rng: _DirtyDataGenerator, upload_no: int) -> tuple:
    schema = BASKET_SCHEMAS[rng.choice((0, 0, 0, 1, 2))]
    extra_columns = rng.sample(("till_note", "a|b", " x"), rng.randint(0, 2))
    header = [*schema.required_columns, *extra_columns]
    rng.shuffle(header)
    error_rate = rng.choice((0, 0, 0, 0.01, 0.1))

    def generate_field(column: str, record_no: int) -> str | None:
        if column in schema.key:
            return rng.text(f"U{upload_no // 2}-{record_no}", error_rate)
        if column in schema.casts:
            return (
                rng.whole(error_rate / 8)
                if schema.casts[column] == "int"
                else rng.amount(error_rate / 8)
            )
        if column == "transaction_date":
            return rng.written(rng.moment(), error_rate)
        return rng.text(rng.choice(NOTES), error_rate)

    num_records = rng.choice((0, 9, 10, 20, 20, 40))
    records = [
        [generate_field(column, record_no) for column in header]
        for record_no in range(num_records)
    ]
    defect = rng.choice(
        ("none",) * 6 + ("surplus", "short", "repeat", "misspelt", "dataset")
    )
    if records and defect in ("surplus", "short", "repeat"):
        last_record = records[-1]
        records[-1] = {
            "surplus": [*last_record, ""],
            "short": last_record[:-2],
            "repeat": records[0],
        }[defect]
    if defect == "misspelt":
        header[:2] = header[0].upper(), header[1] + " "
    dataset = "Transactions" if defect == "dataset" else schema.name
    csv_text = rng.choice(
        (_generate_csv_text(rng, header, records),) * 12 + (None, "", "\ufeff\r\n")
    )
    return (
        dataset,
        f"upload_{upload_no // 2}.csv",
        csv_text,
        FIRST_DAY + timedelta(days=upload_no),
    )


def _generate_promotion_row(rng: _DirtyDataGenerator) -> tuple:
    depth_pct = rng.choice(
        ("1", "20", " 25", "+30", "99", "0", "-10", "100", "20%", "2.0", None)
    )
    return rng.skewed([*PRODUCT_IDS, "p1"]), rng.written(rng.moment()), depth_pct


def generate_dirty_feeds(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate rows for every feed, keyed by feed name."""
    rng = _DirtyDataGenerator(seed)
    catalog_ids = [*PRODUCT_IDS[:-1], *PRODUCT_IDS[:4]]
    member_ids = [*HOUSEHOLD_IDS[:-3], *HOUSEHOLD_IDS[:5], "H98", "H99"]
    catalog_changes = [
        (
            *_generate_product_row(rng, rng.choice(PRODUCT_IDS)),
            date(2024, 2, 1) + timedelta(weeks=week),
        )
        for week in range(12)
        for _ in range(4)
    ]
    catalog_changes += [
        (*row[:-1], row[-1] + timedelta(days=1)) for row in catalog_changes[:8]
    ]
    return {
        "raw_transactions": rng.numbered(
            [_generate_transaction_row(rng) for _ in range(1500)]
        ),
        "raw_products": rng.numbered(
            [(*_generate_product_row(rng, id_), rng.amount()) for id_ in catalog_ids]
        ),
        "raw_households": rng.numbered(
            [_generate_member_row(rng, id_) for id_ in member_ids]
        ),
        "raw_order_lines": rng.numbered(_generate_order_rows(rng, range(260), 0.05)),
        "raw_catalog": rng.numbered(
            [_generate_product_row(rng, id_) for id_ in catalog_ids]
        ),
        "order_corrections": rng.numbered(_generate_correction_rows(rng), repeat=0.1),
        "catalog_changes": rng.numbered(catalog_changes, repeat=0.1),
        "csv_files": rng.numbered(
            [_generate_upload_row(rng, upload_no) for upload_no in range(90)],
            repeat=0.1,
        ),
        "promo_calendar": rng.numbered(
            [_generate_promotion_row(rng) for _ in range(150)]
        ),
        "product_costs": rng.numbered(
            [(rng.text(id_, 0.3), rng.amount()) for id_ in catalog_ids]
        ),
    }
