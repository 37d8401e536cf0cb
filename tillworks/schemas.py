"""Input dataset schemas and data quality thresholds."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field


@dataclass(frozen=True)
class DatasetSchema:
    """The schema of an input dataset. Undeclared columns pass through as strings.

    Attributes:
        name: The dataset's name in reports and errors.
        required_columns: Columns that must be present, in validation order.
        types: Maps column names to ``"str"``, ``"int"``, ``"float"`` or any Spark type such as
            ``"decimal(18,2)"``.
        key: Columns that identify a row. Defaults to the first required column.
        aliases: Maps alternative header names to canonical column names.
    """

    name: str
    required_columns: tuple[str, ...]
    types: Mapping[str, str] = field(default_factory=dict)
    key: tuple[str, ...] = ()
    aliases: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if not self.required_columns:
            raise ValueError(f"schema '{self.name}' needs at least one required column")
        object.__setattr__(self, "required_columns", tuple(self.required_columns))
        object.__setattr__(self, "key", tuple(self.key or self.required_columns[:1]))

    def type_of(self, name: str) -> str:
        """Return a column's declared type, or ``"str"`` if it has none."""
        return self.types.get(name, "str")

    @property
    def casts(self) -> dict[str, str]:
        """The target type of each non-string column, with required columns first."""
        names = dict.fromkeys([*self.required_columns, *self.types])
        return {name: self.types[name] for name in names if self.type_of(name) != "str"}


@dataclass(frozen=True)
class QualityPolicy:
    """Data quality thresholds. Rates are fractions, and a value equal to its threshold passes."""

    min_row_count: int = 10
    max_null_pct: float = 0.05
    max_duplicate_pct: float = 0.01

    def __post_init__(self) -> None:
        if self.min_row_count < 0:
            raise ValueError("min_row_count cannot be negative")
        if not (0 <= self.max_null_pct <= 1 and 0 <= self.max_duplicate_pct <= 1):
            raise ValueError(
                "max_null_pct and max_duplicate_pct are fractions from 0 to 1"
            )


DEFAULT_POLICY = QualityPolicy()

TRANSACTIONS = DatasetSchema(
    "transactions",
    (
        "transaction_id",
        "household_id",
        "product_id",
        "store_id",
        "transaction_date",
        "quantity",
        "sales_amount",
    ),
    types={"quantity": "int", "sales_amount": "float"},
)
PRODUCTS = DatasetSchema(
    "products",
    ("product_id", "product_name", "department", "category", "brand", "unit_price"),
    types={"unit_price": "float"},
)
HOUSEHOLDS = DatasetSchema(
    "households",
    ("household_id", "loyalty_tier", "household_size", "zip_code"),
    types={"household_size": "int"},
)
ORDER_LINES = DatasetSchema(
    "order_lines",
    (
        "order_id",
        "household_id",
        "product_id",
        "quantity",
        "price",
        "discount",
        "order_timestamp",
    ),
    types={"quantity": "int", "price": "float", "discount": "float"},
    key=("order_id", "product_id"),
    aliases={"timestamp": "order_timestamp"},
)
CATALOG = DatasetSchema(
    "catalog",
    ("product_id", "product_name", "category", "subcategory", "brand"),
    aliases={"name": "product_name"},
)

BASKET_SCHEMAS = (TRANSACTIONS, PRODUCTS, HOUSEHOLDS)
ORDER_SCHEMAS = (ORDER_LINES, CATALOG)
ALL_SCHEMAS = BASKET_SCHEMAS + ORDER_SCHEMAS
