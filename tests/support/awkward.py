"""Generate a small marketplace dataset with the edge cases that the tables' key constraints allow.

All values are synthetic, and the malformed ones are intentional. Value pools are kept
small so that random sampling produces ties, boundary values and hot keys.
"""

import math
import random
from datetime import datetime, timedelta
from itertools import count

from cartlake.sources.landing import (
    LANDED_CUSTOMERS,
    LANDED_ITEMS,
    LANDED_ORDERS,
    LANDED_REVIEWS,
)
from cartlake.sources.tables import CUSTOMERS, ORDER_ITEMS, Table

ORDER_IDS = ["", "O1", "o1 ", "ö", *(f"o{n}" for n in range(120))]
CUSTOMER_IDS = [f"c{n}" for n in range(60)]
SELLER_IDS = ["", "S1", "é", "😀", "￮", *(f"s{n}" for n in range(14))]
PRODUCT_IDS = ["", "P1", *(f"p{n}" for n in range(40))]
PREFIXES = ["", "01001", "1001", *(f"0200{n}" for n in range(9))]
STATES = ["SP"] * 9 + ["RJ", "RJ", "sp", "SP\n", "", "SÃO", None]
CATEGORIES = ["casa", "casa", "Casa", "mesa", "sem tradução", "", None]
CARRIERS = ["alfa", "alfa", "alfa", "beta", "Beta", "", None]
STATUSES = ["delivered", "approved"] * 3 + [
    "shipped",
    "canceled",
    "Delivered",
    "deleted",
    None,
]
CITIES = [
    "São Paulo",
    "sao paulo",
    "SA\N{COMBINING TILDE}O\N{NO-BREAK SPACE} PAULO\t",
    "sao paolo",
    "sao pauloxyz",
    "sao 😀aulo",
    "IRATI Ç",
    "\N{EM SPACE}",
    "\x1f",
    "",
    None,
]
AMOUNTS = [
    "10",
    "10",
    "10.01",
    "0.01",
    "0",
    "-3.50",
    "99.99",
    "33.33",
    "9999999999.99",
    None,
]
MESSAGES = [
    "Não chegou!",
    "NÃO chegou, não",
    "produto ótimo",
    "muito bom\nmuito bom",
    'veio "quebrado" \\',
    "produto quebrado 😀 2x",
    " ",
    "\t",
    "",
    None,
]
INTEGER_TEXTS = [
    "1",
    "2",
    " 3 ",
    "03",
    "-4",
    "+5",
    "1.0",
    "1234567890",
    "١",
    "7\n",
    "",
    None,
]
AMOUNT_TEXTS = [
    "12.50",
    " 7 ",
    "-0.5",
    "1234567890123456.78",
    "12345678901234567",
    "1.999",
    ".5",
    "5.",
    "12,50",
    "1e3",
    "NaN",
    "\t1",
    "  ",
    None,
]
TIME_TEXTS = [
    "2022-03-13 02:30:00",
    "2022-08-01 10:00:00",
    " 2022-09-20 00:00:00 ",
    "2022-08-05 23:59:59",
    "0001-01-01 00:00:00",
    "1582-10-10 00:00:00",
    "0000-01-01 00:00:00",
    "2022-02-30 00:00:00",
    "2022-01-01 24:00:00",
    "2022-01-01 00:00:60",
    "2022-01-01T00:00:00",
    "2022-01-01",
    "29/02/2020 13:05",
    "29/02/2021 13:05",
    "",
    None,
]

# Timestamps on the jobs' cutoff boundaries, plus one in New York's daylight saving time gap.
PURCHASE_TIMES = [
    "1969-12-31 23:00",
    "2021-01-01",
    "2021-01-28 23:59:59.999999",
    "2021-12-31 18:00",
    "2022-01-01",
    "2022-03-13 02:30",
    "2022-03-15",
    "2022-06-30 18:00",
    "2022-07-01",
    "2022-09-15",
    "2022-11-24",
    "2022-12-01",
    "2022-12-31 18:00",
]
CHANGE_TIMES = [
    "2022-12-31",
    "2023-01-10",
    "2023-01-15",
    "2023-01-16",
    "2023-02-01",
    "2023-03-12 02:30",
]
DURATIONS = [
    timedelta(0),
    timedelta(hours=6),
    timedelta(hours=6, microseconds=1),
    timedelta(hours=1),
    timedelta(days=1),
    timedelta(days=5),
    timedelta(days=30),
    timedelta(microseconds=-1),
]


class EdgeCaseDataGenerator:
    """Builds the rows of every source table from a seed."""

    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def tables(self) -> dict[str, list[dict]]:
        """Return the generated rows, keyed by table name."""
        return {
            "shop_orders": self._repeated(
                orders := [self._order(key) for key in ORDER_IDS[:-6]]
            ),
            "order_items": self._repeated(items := self._items(orders)),
            "order_payments": self._repeated([self._payment(n) for n in range(150)]),
            "order_reviews": self._repeated(self._reviews()),
            "order_updates": self._repeated([self._update(n) for n in range(300)]),
            "shop_customers": [self._customer(key) for key in CUSTOMER_IDS[:-3]],
            "sellers": [self._seller(key) for key in [*SELLER_IDS[:-2], "idle"]],
            "products": [self._product(key) for key in PRODUCT_IDS[:-2]],
            "category_names": [
                {
                    "product_category_name": name,
                    "product_category_name_english": english,
                }
                for name, english in (
                    ("casa", "home"),
                    ("mesa", "table"),
                    ("", "blank"),
                )
            ],
            "geo_points": self._repeated([self._point() for _ in range(70)]),
            "staged_lines": [
                {"record_id": n, **line}
                for n, line in enumerate(
                    self._repeated([self._line() for _ in range(150)])
                )
            ],
            "landing_files": self._landing_files(),
            "item_updates": self._feed(self._item_versions(items, orders), ORDER_ITEMS),
            "customer_updates": self._feed(
                [self._customer(self._key(CUSTOMER_IDS)) for _ in range(60)], CUSTOMERS
            ),
        }

    def _repeated(self, rows: list[dict]) -> list[dict]:
        """Add duplicates and randomize the order; one row makes up about a third of the result."""
        duplicates = self.random.sample(rows, len(rows) // 8)
        rows = rows + duplicates + [self.pick(rows)] * (len(rows) // 2)
        return self.random.sample(rows, len(rows))

    def _key(self, keys: list[str], nullable: bool = False) -> str | None:
        """Sample a key with skew: one hot key is returned about a third of the time."""
        return (
            keys[5]
            if self.random.random() < 1 / 3
            else self.pick(keys + [None] * nullable)
        )

    def _after(self, timestamp: datetime | None) -> datetime:
        return (timestamp or datetime(2022, 5, 5)) + self.pick(DURATIONS)

    def _mostly(self, value: object) -> object:
        return value if self.random.random() < 0.9 else None

    def _order(self, order_id: str) -> dict:
        purchased_at = self._after(datetime.fromisoformat(self.pick(PURCHASE_TIMES)))
        approved_at = self._after(purchased_at)
        shipped_at = self._after(approved_at)
        return {
            "order_id": order_id,
            "customer_id": self._key(CUSTOMER_IDS, nullable=True),
            "order_status": self.pick(STATUSES),
            "order_purchase_timestamp": self._mostly(purchased_at),
            "order_approved_at": self._mostly(approved_at),
            "order_delivered_carrier_date": self._mostly(shipped_at),
            "order_delivered_customer_date": self._mostly(self._after(shipped_at)),
            "order_estimated_delivery_date": self.pick(
                [self._after(approved_at), None]
            ),
            "carrier": self.pick(CARRIERS),
            "updated_at": self.pick(
                [shipped_at, datetime.fromisoformat(self.pick(CHANGE_TIMES))]
            ),
        }

    def _items(self, orders: list[dict]) -> list[dict]:
        purchase_times = {
            order["order_id"]: order["order_purchase_timestamp"] for order in orders
        }
        return [
            {
                "order_id": (order_id := self._key(ORDER_IDS)),
                "order_item_id": position - 3,
                "product_id": self._key(
                    PRODUCT_IDS[: self.pick([8, None])], nullable=True
                ),
                "seller_id": self._key(SELLER_IDS, nullable=True),
                "shipping_limit_date": self._mostly(
                    self._after(purchase_times.get(order_id))
                ),
                "price": self.pick(AMOUNTS),
                "freight_value": self.pick(AMOUNTS),
                "landed_at": self._after(purchase_times.get(order_id)),
            }
            for position in range(500)
        ]

    def _payment(self, sequence_number: int) -> dict:
        return {
            "order_id": self._key(ORDER_IDS),
            "payment_sequential": sequence_number,
            "payment_type": self.pick(["credit_card", "voucher", "", None]),
            "payment_installments": self.pick([1, 2, 3, 7, 24, 25, 0, -1, None]),
            "payment_value": self.pick(AMOUNTS),
        }

    def _reviews(self) -> list[dict]:
        keys = sorted(
            {
                (f"r{self.random.randrange(90)}", self._key(ORDER_IDS))
                for _ in range(200)
            }
        )
        return [
            {
                "review_id": review_id,
                "order_id": order_id,
                "review_score": self.pick([1, 1, 2, 3, 4, 5, 5, 0, 10, None]),
                "review_comment_title": self.pick(["Ruim", None]),
                "review_comment_message": self.pick(MESSAGES),
                "review_creation_date": self._mostly(self.pick(PURCHASE_TIMES)),
                "review_answer_timestamp": self.pick([*CHANGE_TIMES[:2], None]),
            }
            for review_id, order_id in keys
        ]

    def _update(self, update_id: int) -> dict:
        updated_at = self._after(datetime.fromisoformat(self.pick(CHANGE_TIMES)))
        change_type = self.pick(["upsert"] * 5 + ["delete", "DELETE"])
        order_id = self._key(ORDER_IDS)
        return {
            **(
                {"order_id": order_id}
                if change_type == "delete"
                else self._order(order_id)
            ),
            "update_id": update_id - 20,
            "change_type": change_type,
            "updated_at": updated_at,
            "landed_at": self._after(updated_at),
        }

    def _item_versions(self, items: list[dict], orders: list[dict]) -> list[dict]:
        """Generate item versions: inserts, updates to some existing keys, and no-op updates."""
        new_items = self._items(orders)
        existing_keys = (
            {name: item[name] for name in ORDER_ITEMS.key} for item in items[:40] * 3
        )
        return [
            *new_items[-40:],
            *(item | key for item, key in zip(new_items, existing_keys)),
            *items[40:50],
        ]

    def _feed(self, versions: list[dict], table: Table) -> list[dict]:
        changes = []
        for update_id, row in enumerate(versions, start=-5):
            updated_at = self._after(datetime.fromisoformat(self.pick(CHANGE_TIMES)))
            change_type = self.pick(["upsert"] * 5 + ["delete", "DELETE"])
            values = (
                {name: row[name] for name in table.key}
                if change_type == "delete"
                else row
            )
            timestamps = {
                "updated_at": updated_at,
                "landed_at": self._after(updated_at),
            }
            changes.append(
                {
                    **values,
                    **timestamps,
                    "update_id": update_id,
                    "change_type": change_type,
                }
            )
        return self._repeated(changes)

    def _customer(self, customer_id: str) -> dict:
        return {
            "customer_id": customer_id,
            "customer_unique_id": self._key(
                ["", *(f"b{n}" for n in range(25))], nullable=True
            ),
            "customer_zip_code_prefix": self._key([*PREFIXES, "99999"], nullable=True),
            "customer_city": self.pick(CITIES),
            "customer_state": self.pick(STATES),
        }

    def _seller(self, seller_id: str) -> dict:
        return {
            "seller_id": seller_id,
            "seller_zip_code_prefix": self._key(
                [*PREFIXES[:7], "99999"], nullable=True
            ),
            "seller_city": self.pick(CITIES),
            "seller_state": self.pick(STATES),
        }

    def _product(self, product_id: str) -> dict:
        sizes_cm = [10, 25, 2_000_000_000, 0, -1, None]
        return {
            "product_id": product_id,
            "product_category_name": self.pick(CATEGORIES),
            "product_weight_g": self.pick(
                [1, 250, 999, 1000, 1000, 1001, 2**31 - 1, 0, -5, None]
            ),
            **{
                f"product_{dim}_cm": self.pick(sizes_cm)
                for dim in ("length", "height", "width")
            },
        }

    def _point(self) -> dict:
        lat = self.random.uniform(-24, -22)
        lng = self.random.uniform(-47, -44)
        return {
            "geolocation_zip_code_prefix": self.pick([*PREFIXES, None]),
            "geolocation_lat": self.pick(
                [lat] * 12 + [-35.0, lng, 0.0, -0.0, math.nan, None]
            ),
            "geolocation_lng": self.pick([lng] * 12 + [-30.0, lat, math.inf, None]),
            "geolocation_city": self.pick(CITIES),
            "geolocation_state": self.pick(STATES[7:]),
        }

    def _line(self) -> dict:
        return {
            "order_id": self.pick(["o1", " o1 ", "o2", " ", "", None]),
            "order_item_id": self.pick(INTEGER_TEXTS[: self.pick([4, None])]),
            "seller_id": self.pick(["s1", "\ts1 ", "", None]),
            "zip_code_prefix": self.pick([" 01001", *PREFIXES[:3], None]),
            "city": self.pick(CITIES),
            "price": self.pick(AMOUNT_TEXTS[: self.pick([4, None])]),
            "shipped_at": self.pick(TIME_TEXTS[: self.pick([6, None])]),
            "note": self.pick([*MESSAGES, "Frágil " * 3000]),
        }

    def _landing_files(self) -> list[dict]:
        datasets = (
            [LANDED_ITEMS] * 9
            + [LANDED_ORDERS] * 5
            + [LANDED_CUSTOMERS, LANDED_REVIEWS] * 3
        )
        contents = [(dataset.name, self._csv(dataset)) for dataset in datasets]
        contents += self.random.sample(contents, 4)
        file_ids = count(start=-2, step=3)
        return [
            {
                "file_id": next(file_ids),
                "dataset": dataset,
                "file_name": "export.csv",
                "landed_at": self.pick(
                    ["2023-01-01 05:59", "2023-01-01 06:00", "2023-01-02"]
                ),
                "content": content,
            }
            for dataset, content in contents
        ]

    def _csv(self, dataset: Table) -> str:
        columns = list(dataset.columns)
        extended_columns = [*columns, "sales.channel", "file_id"]
        header = self.pick(
            [columns, columns, columns[::-1], columns[:-1], extended_columns]
        )
        records = [header]
        for key in self.random.sample(range(16), self.pick([0, 12, 12, 12, 12])):
            fields = [self._landed_value(dataset, name, key) for name in header]
            duplicated = [fields, fields]
            too_short = [fields[:-1]]
            too_long = [[*fields, ""]]
            records += self.pick([[fields]] * 6 + [duplicated, too_short, too_long])
        line_ending = self.pick(["\n", "\r\n"])
        lines = (",".join(map(self._csv_field, record)) for record in records)
        body = "".join(line + line_ending * self.pick([1, 1, 2]) for line in lines)
        text = self.pick(["", "\N{BYTE ORDER MARK}"]) + body
        return self.pick([text, text.rstrip("\r\n")])

    def _landed_value(self, dataset: Table, column: str, key: int) -> str | None:
        """Generate a raw field value; ``key`` is the record's number, unique within its file."""
        if column == dataset.key[0]:
            return self.pick([f"{column[0]}{key}"] * 6 + [f" {column[0]}{key} ", " "])
        values_by_column = {
            "customer_id": CUSTOMER_IDS[:18],
            "customer_unique_id": ["b1", " b1", "b2", "b3", None],
            "customer_zip_code_prefix": PREFIXES,
            "seller_id": [*SELLER_IDS[:7], " s1 ", "unknown"],
            "product_id": PRODUCT_IDS,
        }
        values_by_type = {
            "bigint": INTEGER_TEXTS[: self.pick([2, 2, None])],
            "int": INTEGER_TEXTS[:5],
            "decimal(18,2)": AMOUNT_TEXTS[: self.pick([3, 3, None])],
            "timestamp_ntz": TIME_TEXTS[: self.pick([4, 4, 4, 4, None])],
        }
        free_text = [*MESSAGES, "a\r\nb", '"', ",", '","']
        return self.pick(
            values_by_column.get(column)
            or values_by_type.get(dataset.columns.get(column), free_text)
        )

    def _csv_field(self, value: str | None) -> str:
        value = value or ""
        must_quote = any(character in value for character in ',"\n')
        quoted = '"' + value.replace('"', '""') + '"'
        return quoted if must_quote or self.random.random() < 0.1 else value
