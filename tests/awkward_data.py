"""Generate a small edge-case dataset, sampling from short lists so ties and boundaries are common.

All data, including the malformed lines, names and addresses, is synthetic.
"""

import json
import random
from datetime import date, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tierflow.queries.dataset import REPORT_TIME, SCHEMAS

LOAD_DATES = [date(2024, 3, day) for day in (1, 2, 7, 8, 8, 9, 15)]
HISTORICAL_DATES = [
    date(2024, 1, 1) + timedelta(days=days)
    for days in (-1, 0, 5, 6, 29, 30, 31, 36, 60)
]
OUTLIER_DATES = [
    date(1969, 12, 31),
    date(2019, 12, 31),
    date(2023, 1, 1),
    date(2031, 1, 1),
]

ORDER_IDS = [None, "", " ", "A", " A ", "a", "A\t", " A", "\U0001f600", "￮"]
ORDER_IDS += [f"O{i}" for i in range(12)]
CUSTOMER_IDS = [None, "", "C1", "C1", " C1", "c1", "C2", "C3", "C4", "Cé"]
PRODUCT_IDS = [None, "", "P1", " P1 ", "p1", *(f"P{i}" for i in range(2, 16))]
SKUS = [None, "", "  ", "S1", "S1", " S1", "S2", "S2", "\U0001f600", "￮"]
STATUSES = [
    None,
    "",
    "pending",
    "pending",
    "shipped",
    "cancelled",
    "CANCELLED",
    " Canceled",
]
STATUSES += ["In Transit", "EXPÉDIÉ", "delivered\t", 'on "hold", sorry']
CATEGORIES = [None, "", "UNKNOWN", " UNKNOWN ", "unknown", "tools", "tools", "décor"]
COUNTS = [None, -1, 0, 1, 1, 2, 3, 7, 2**40]
PRICES = [
    None,
    0.0,
    -1.5,
    0.01,
    1.005,
    2.675,
    0.125,
    9.99,
    9.99,
    10.0,
    20.02,
    1e6,
    1000000.01,
]
TIMESTAMP_STRINGS = [
    "2024-03-01",
    "2024-03-02T00:00:00",
    "2024-03-02 00:00:00Z",
    "2024-03-01T20:30:00-03:30",
    "2024-03-02T23:59:59.999999",
    "2024-03-03T01:00:00.5+05:30",
    "2024-03-08T12:00:00+00:00",
    "2024-03-10T02:30:00",
    "2024-02-29T23:00:00-02:00",
    "2024-04-01T00:30:00+01:00",
    "1969-12-31T23:59:59.5Z",
] * 3 + [
    None,
    "",
    "2024",
    "2024-3-1",
    "2023-02-29",
    " 2024-03-01",
    "2024-03-01\n",
    "2024-03-01Z",
    "2024-03-01T10:15",
    "2024-03-01T24:00:00",
    "2024-03-01T10:15:60",
    "2024-03-01T10:15:00.1234567",
]
EDGE_CASE_JSON_LINES = [
    "",
    " \t",
    "null",
    "12",
    '"text"',
    "[]",
    '[{"order_id": "O1"}]',
    "{}",
    '{"order_id": "O1"',
    '{"order_id": "O1"} and more',
    '{"order_id": "O1"}{"order_id": "O2"}',
    '{"order_id": "O1"},{"order_id": "O2"}',
    '{"order_id": "O1"}]}',
    "{'order_id': 'O1'}",
    '{"ORDER_ID": "O1", "extra": {"order_id": "O2"}, "a \\"b\\" c": [1], "": false}',
    '{"order_id": 7, "product_id": 8, "quantity": 2.0, "stock_qty": 2.0}',
    '{"order_id": "O1", "quantity": "2", "unit_cost": "NaN"}',
    '{"order_id": "O1", "quantity": 9223372036854775808, "stock_qty": true}',
    '{"order_id": "O\\u0022 1\\\\",\r"unit_price": 1e2, "amount": 3, "order_date": "2024-03-01"}',
    "<html>busy</html>",
]
EDGE_CASE_CSV_FIELDS = [
    "",
    '""',
    " 3 ",
    "+3",
    "3.",
    ".5",
    "1e3",
    "NaN",
    " ",
    '"1,5"',
    '"open',
    'a"b',
]
FILE_NAMES = ["a", "b", "A", "_c", ".d", "e 100% #1+2", "é", "f:g", "%5Fc", "[h]"]
SOURCES = ["sales", "inventory", "Sales", "nightly", "never"]


def write_dataset(output_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write every dataset table as Parquet. Tables missing from ``tables`` are written empty."""
    output_dir.mkdir(exist_ok=True)
    for name, ddl in SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        table = pa.Table.from_pylist(tables.get(name, []), schema)
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


class EdgeCaseDataGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def tables(self) -> dict[str, list[dict]]:
        table_specs = {
            "bronze_sales": (lambda row_id: self.bronze(row_id, self.order()), 500),
            "bronze_inventory": (
                lambda row_id: self.bronze(row_id, self.snapshot()),
                500,
            ),
            "landed_files": (self.upload, 160),
            "api_pages": (self.response, 200),
            "stored_orders": (self.fact, 400),
            "stored_customers": (self.customer_version, 40),
            "registry_writes": (self.registry_write, 80),
            "run_log": (self.run_event, 200),
            "storage_log": (self.request, 200),
            "app_traces": (self.trace, 2500),
            "dq_history": (self.check, 700),
        }
        tables = {
            name: [make_row(i) for i in range(count)]
            for name, (make_row, count) in table_specs.items()
        }
        tables["stored_products"] = [self.product(key) for key in PRODUCT_IDS[1:-2]]
        for name in (
            "stored_orders",
            "stored_customers",
            "run_log",
            "storage_log",
            "dq_history",
        ):
            tables[name] += tables[name][:20]
        for rows in tables.values():
            self.random.shuffle(rows)
        return tables

    def row(self, **choices: list) -> dict:
        return {name: self.pick(values) for name, values in choices.items()}

    def moment(self):
        hours = self.pick([-1, 0, 0, 1, 2, 3, 6, 7, 12, 13, 19, 26, 30, 54, 168])
        micros = self.pick(
            [0, 0, 0, 1, -1, 60_000_000, 299_999_999, 300_000_000, 1_800_000_000]
        )
        return REPORT_TIME - timedelta(hours=hours) + timedelta(microseconds=micros)

    def order(self) -> dict:
        return self.row(
            order_id=ORDER_IDS,
            customer_id=CUSTOMER_IDS,
            product_id=PRODUCT_IDS,
            quantity=COUNTS,
            unit_price=PRICES,
            amount=PRICES,
            status=STATUSES,
            order_date=TIMESTAMP_STRINGS,
            ingested_at=TIMESTAMP_STRINGS,
        )

    def snapshot(self) -> dict:
        return self.row(
            product_id=PRODUCT_IDS[:8],
            sku=SKUS,
            name=[None, "saw", "saw", " saw "],
            category=CATEGORIES,
            stock_qty=COUNTS,
            reorder_level=COUNTS,
            unit_cost=[None, 0.0, 1.5, 1.5, 1.5, 2.5],
            last_updated=TIMESTAMP_STRINGS,
            ingested_at=TIMESTAMP_STRINGS,
        )

    def person(self) -> dict:
        return self.row(
            customer_id=[*CUSTOMER_IDS, "  "],
            first_name=["Ada", " Ada ", None],
            last_name=['O"Hara', "Quill, jr"],
            email=["ada@example.com", " "],
            tier=["Plus"],
            region=["north\t"],
            signup_date=TIMESTAMP_STRINGS,
            ingested_at=TIMESTAMP_STRINGS,
        )

    def bronze(self, row_id: int, record: dict) -> dict:
        return (
            self.row(_id=[row_id], _date=LOAD_DATES, _corrupt_record=[None] * 19 + [""])
            | record
        )

    def json_line(self, source: str) -> str:
        if self.random.random() < 0.25:
            return self.pick(EDGE_CASE_JSON_LINES)
        record = self.snapshot() if source == "inventory" else self.order()
        return json.dumps(record, ensure_ascii=self.pick([True, False]))

    def csv_line(self, source: str) -> str:
        def format_field(value) -> str:
            text = "" if value is None else str(value).replace("\n", "")
            if self.random.random() < 0.05:
                return self.pick(EDGE_CASE_CSV_FIELDS)
            should_quote = '"' in text or "," in text or self.random.random() < 0.1
            return '"' + text.replace('"', '""') + '"' if should_quote else text

        record = self.person() if source == "customers" else self.order()
        line = ",".join(map(format_field, record.values()))
        return self.pick([line] * 8 + ["", "  ", line + ",", line.rpartition(",")[0]])

    def upload(self, row_id: int) -> dict:
        source = self.pick(
            ["sales", "sales", "inventory", "customers", "partner-drops"]
        )
        extension = self.pick([".ndjson", ".ndjson", ".csv", ".csv", ".CSV", ".gz"])
        make_line = self.json_line if extension == ".ndjson" else self.csv_line
        line_sep = self.pick(["\n", "\r\n"])
        lines = [make_line(source) for _ in range(self.pick([0, 1, 20, 40]))]
        content = line_sep.join(lines) + self.pick(["", line_sep])
        if source == "partner-drops":
            content = self.pick(["", "a|b\n", "a|b\r\n", "A|b\n", "☕\x00"])
        return self.row(
            file_id=[row_id],
            source=[source],
            _date=LOAD_DATES[:4],
            file_name=[name + extension for name in FILE_NAMES],
            uploaded_at=[self.moment()],
            content=[content],
        )

    def response(self, row_id: int) -> dict:
        pull_id = self.random.randrange(30)
        source, records_key = [("sales", "orders"), ("inventory", "snapshots")][
            pull_id % 2
        ]
        records = [self.json_line(source) for _ in range(self.pick([0, 1, 3, 6]))]
        json_array = (
            "[" + ",\n".join(record for record in records if record.strip()) + "]"
        )
        payload = self.pick(
            [json_array] * 6 + [json.dumps(self.order()), "null", '"[1]"', '""', "5"]
        )
        next_urls = ["u0", "u1", "u2", "u3", "7", "lost", "", None, 7, {"next": "u1"}]
        links = json.dumps(self.row(next=next_urls, next_url=next_urls))
        body = f'{{"{records_key}": {payload}, {links[1:]}'
        return self.row(
            response_id=[row_id],
            pull_id=[pull_id],
            source=[source],
            _date=[LOAD_DATES[pull_id % 3]] * 9 + [LOAD_DATES[-1]],
            url=["u0", "u1", "u2", "u3", "7"],
            is_first=[True, False, False],
            fetched_at=[self.moment()],
            http_status=[200] * 14 + [299, 299, 199, 300, 401, 429, 503],
            body=[body] * 12
            + [json_array, links, None, "", "null", body[:-1], body + "}"],
        )

    def fact(self, row_id: int) -> dict:
        order_dates = HISTORICAL_DATES * 3 + LOAD_DATES + OUTLIER_DATES + [None]
        return self.order() | self.row(
            order_date=order_dates, _date=HISTORICAL_DATES + LOAD_DATES
        )

    def product(self, key: str) -> dict:
        return self.snapshot() | self.row(
            product_id=[key], category=["tools"] * 12 + [None, ""], unit_cost=PRICES[:5]
        )

    def customer_version(self, row_id: int) -> dict:
        return self.row(
            customer_id=CUSTOMER_IDS[:-1],
            last_known_status=STATUSES[:5],
            valid_from=HISTORICAL_DATES[:5],
            valid_to=[*HISTORICAL_DATES, date.max, date.max],
            is_current=[True, False],
        )

    def registry_write(self, row_id: int) -> dict:
        return self.row(
            write_id=[row_id],
            table_name=["t", "T", "t ", "", *"abcdefgh"],
            owner_team=[None, "one", "other"],
            last_refreshed_at=[None, *(self.moment() for _ in range(5))],
            row_count=COUNTS,
            sla_by_utc=[
                None,
                "",
                "06:00",
                "06:00",
                "00:00",
                "23:59",
                "24:00",
                "6:00",
                "06:00\n",
            ],
            description=[None, "text"],
        )

    def run_event(self, row_id: int) -> dict:
        return self.row(
            run_id=[f"r{i}" for i in range(50)],
            job_name=[
                *(f"ingest_{source}" for source in SOURCES),
                "ingest_",
                "ingestXy",
                "gold",
            ],
            status=[
                "Queued",
                "InProgress",
                "Succeeded",
                "Failed",
                "Cancelled",
                "failed",
            ],
            time_generated=[self.moment()],
            error_message=[None, "x" * 5000],
        )

    def request(self, row_id: int) -> dict:
        source = self.pick(SOURCES[:-1])
        paths = [f"/bronze/{source}/f", f"/x/BRONZE/{source}?a=/b", f"/bronze/{source}"]
        paths += [
            f"/bronze//bronze/{source}",
            f"/bronze2/{source}",
            "/bronze/",
            f"/gold/{source}",
        ]
        return self.row(
            time_generated=[self.moment()],
            operation_name=["PutBlob", "PutBlock", "PutBlockList", "putblob"],
            uri=[f"https://store.example{path}" for path in paths],
        )

    def trace(self, row_id: int) -> dict:
        counts = [None, 5, "5", -5, "+5", " 5", 5.0, 2**31, "many", True]
        properties = self.row(
            component=["dq-runner", "dq-runner", "DQ-Runner"],
            status=["Failed"] * 5 + ["failed"],
            source=SOURCES,
            record_count=counts,
            failed_rows=counts,
            rule_name=[None, "rule", 3],
            table_name=[None, "table"],
        )
        payload = json.dumps(properties)
        return self.row(
            time_generated=[self.moment()],
            resource_type=["WEB/SITES"] * 40
            + ["web/sites", "ANALYSISSERVICES/SERVERS"],
            resource_name=["one"] * 5 + ["One"],
            severity_level=[None, 1, 2, 4],
            message=[None, "ingestion.complete"],
            properties=[payload] * 6
            + [
                None,
                payload[:-1],
                payload + "x",
                f"[{payload}]",
                f'{{"in": {payload}}}',
            ],
        )

    def check(self, row_id: int) -> dict:
        tiers = ("bronze", "silver", "gold")
        return self.row(
            run_id=[f"v{row_id // 3}"],
            table_name=[
                f"{tier}_{source}" for tier in tiers for source in SOURCES[:-1]
            ],
            rule_name=[f"rule{row_id % 3}"],
            severity=["ERROR", "WARNING", "error"],
            passed=[True, False],
            failing_count=[0, 1, 2**33],
            run_timestamp=[self.moment().isoformat()] * 5
            + [self.pick(TIMESTAMP_STRINGS) or "soon"],
        )
