"""Generators for small edge-case tables. All data, including malformed payloads, is synthetic.

Values are sampled from short lists so that ties, nulls and window boundaries often coincide. In
most tables, a third of the rows are duplicates of a single row.
"""

import json
import math
import random
from datetime import timedelta, timezone

import pyarrow.parquet as pq

from claimloom import schemas
from claimloom.functions.time import EPOCH
from tests.helpers import make_arrow_table, at, make_message

EDGE_CASE_IDS = [
    "",
    " x",
    "X",
    "x",
    "\u00e9",
    "e\u0301",
    "\uff21",
    "\U0001f600",
    "long" * 90,
]
CLAIM_IDS = [f"c{i}" for i in range(70)] + EDGE_CASE_IDS
MEMBER_IDS = ["hot"] * 12 + [f"m{i}" for i in range(12)] + EDGE_CASE_IDS
PROVIDER_IDS = ["hot"] * 8 + [f"p{i}" for i in range(6)] + EDGE_CASE_IDS[:5]
AMOUNTS = [
    None,
    0.0,
    -1.0,
    -0.3,
    0.1,
    0.2,
    -75.5,
    75.5,
    3000.0,
    3000.01,
    0.125,
    412.37,
    812345.67,
]
SCORES = [0.0, 0.05, 0.15, 0.35, 0.5, 0.75, 0.8999, 0.9, 0.99, 1.0, -0.1, 1.5, math.nan]
DECISIONS = ["APPROVE", "APPROVE", "REVIEW", "DECLINE", "DECLINE", "approve", ""]
OUTCOMES = ["PAID"] * 5 + ["DENIED", "FRAUD_CONFIRMED", "CHARGEBACK", "paid", ""]
MODEL_URIS = ["", "models:/other/Production"] + [
    f"models:/claim-risk/{ref}"
    for ref in ("Production", "Production", "2", "02", "99", "Staging")
]
INVALID_TIMESTAMPS = [
    None,
    "",
    "2025-06-30",
    "2025-06-30T12:00",
    "2025-02-30T12:00:00",
    "2025-06-30T24:00:00",
    "2025-06-30T12:00:00.1234567",
    "2025-06-30T12:00:00+0200",
    " 2025-06-30T12:00:00",
    "2025-06-30T12:00:00Z\n",
]
MALFORMED_PAYLOADS = [
    None,
    b"",
    b" \n",
    b"{}",
    b" { } ",
    b"null",
    b"7",
    b'"text"',
    b'[{"claim_id": "c1"}]',
    b'{"claim_id": "c1"',
    b'{"claim_id": "c1"} and more',
    b'{"claim_id": "c1"}\r\n\n{"claim_id": "c2"}\n',
    b'{"claim_id": "c3"}\n{"claim_id": "caf\xe9"}\n{"claim_id": "caf\xc3\xa9"}',
    b"{'claim_id': 'c1'}",
    b"\x8b\xfe\x00",
]


class EdgeCaseGenerator(random.Random):
    """Random row generator. Each table is generated by the method of the same name."""

    def time(self):
        day = self.choice([0, 0, 0, 0, -1, -3.5, -4])
        minutes = self.choice(
            [0, 5, 25, 30, 35, 55, 60, 65, 90, 120, 125, -5, self.randrange(180)]
        )
        return at(
            -minutes, days=day, microseconds=self.choice([0, 0, 0, 1, -1, 1000, -1000])
        )

    def whole_millisecond(self):
        ts = self.time()
        return ts - timedelta(microseconds=ts.microsecond % 1000)

    def maybe(self, value):
        return None if self.random() < 0.08 else value

    def ids(self):
        pools = (CLAIM_IDS, MEMBER_IDS, PROVIDER_IDS, PROVIDER_IDS)
        return {
            name: self.choice(pool)
            for name, pool in zip(schemas.CLAIM_ID_COLUMNS, pools)
        }

    def request_fields(self):
        return {
            **{name: self.maybe(value) for name, value in self.ids().items()},
            "claim_amount": self.choice(AMOUNTS),
            "channel": self.choice(["api", "api", "web", "API", "api ", None]),
            "attachments_count": self.choice([0, 0, 1, 3, -1, 2**31 - 1, None]),
        }

    def claim(self):
        ts = self.time()
        tz = timezone(timedelta(minutes=self.choice([0, 120, -210])))
        naive_ts = ts.replace(tzinfo=None)
        ts_strings = [
            ts.astimezone(tz).isoformat(),
            f"{naive_ts.isoformat()}Z",
            str(naive_ts),
        ]
        delay = self.choice(
            [0, 0, 1, 60, 300, 300, 300.000001, 4000, 200_000, -0.000001]
        )
        return {
            **self.request_fields(),
            "procedure_code": self.choice(["P900", "P100", "p900", None]),
            "submit_ts": self.choice(
                ts_strings if self.random() < 0.9 else INVALID_TIMESTAMPS
            ),
            "label_should_decline": self.choice([0, 0, 1, 1, -1, 2, None]),
            "ingest_ts": ts + timedelta(seconds=delay),
        }

    def with_copies(self, rows, **skew_values):
        rows = rows + self.choices(rows, k=len(rows) // 8)
        rows += [{**rows[0], **skew_values}] * (len(rows) // 2)
        return self.sample(rows, len(rows))

    def numbered(self, rows, id_column):
        return [{**row, id_column: i} for i, row in enumerate(rows)]

    def bronze_claims(self):
        rows = [self.claim() for _ in range(400)] + [{"ingest_ts": at()}] * 3
        for ts in (
            "1969-12-31T23:58:00",
            "1970-01-01T00:03:00Z",
            "2035-06-01 00:00:00",
        ):
            rows.append({**self.claim(), "member_id": "hot", "submit_ts": ts})
        skew = {
            "submit_ts": at(-60).isoformat(),
            "ingest_ts": at(-59),
            "claim_amount": 0.1,
        }
        return self.with_copies(
            rows, member_id="hot", provider_id="hot", policy_id="hot", **skew
        )

    def claim_messages(self):
        schema_mismatches = [
            {"claim_amount": "12.5"},
            {"claim_amount": 750},
            {"attachments_count": 1.0},
            {"attachments_count": 2**31},
            {"label_should_decline": True},
            {"member_id": 214},
            {"origin": {"channel": "web"}, "Channel": "web"},
        ]
        rows = []
        for _ in range(150):
            fields = {**self.claim(), **self.choice([{}] * 8 + schema_mismatches)}
            topic = self.choice(["claims_raw"] * 9 + ["claims_audit"])
            rows.append(make_message(0, topic, fields, fields["ingest_ts"]))
        rows += [
            make_message(0, "claims_raw", payload) for payload in MALFORMED_PAYLOADS
        ]
        return self.numbered(self.with_copies(rows), "message_id")

    def event_messages(self):
        numbers = [
            None,
            "",
            "0.35",
            "9.1e-1",
            1,
            " 1",
            "01",
            "1.",
            "NaN",
            "high",
            True,
            [0.2],
        ]
        timestamps = [
            "1751284965",
            1751284965,
            "175128496",
            "soon",
            "2025-06-30 12:10:54.082999",
        ]
        payloads = []
        for _ in range(60):
            decision = {
                **self.decision(),
                "risk_score": self.choice(SCORES[:-1] * 2 + numbers),
            }
            decision.update(
                ts=self.choice(timestamps), member_id=self.choice(["m1", None, 40417])
            )
            outcome = {
                **self.outcome(),
                "payout_amount": self.choice(AMOUNTS + numbers),
            }
            payloads += [("claims_decisions", decision), ("claims_outcomes", outcome)]
        payloads.append(
            ("claims_outcomes", json.dumps({"outcome": "PAID"}, indent=2).encode())
        )
        for topic in ("claims_decisions", "claims_outcomes", "Claims_Decisions"):
            payloads += [
                (topic, payload) for payload in [{"other": 1}, *MALFORMED_PAYLOADS]
            ]
        deliveries = payloads + self.choices(payloads[:12], k=150)
        rows = [
            make_message(0, topic, payload, self.time())
            for topic, payload in deliveries
        ]
        return self.numbered(self.with_copies(rows), "message_id")

    def gold_history(self):
        rows = []
        for _ in range(300):
            row = {**self.request_fields(), "event_ts": self.maybe(self.time())}
            row.update(
                {name: self.randrange(2) for name in ("is_api", "no_attachments")}
            )
            for name in schemas.MODEL_INPUTS[3:]:
                row[name] = (
                    self.randrange(4) if "count" in name else self.choice(AMOUNTS[1:])
                )
            row["log_claim_amount"] = self.maybe(
                self.choice([0.0, 1.0, 2.0, self.uniform(0, 9)])
            )
            rows.append(
                {**row, "label": self.choice([0, 0, 1, row["is_api"], -1, 2, None])}
            )
        return self.with_copies(
            rows, member_id="hot", provider_id="hot", event_ts=at(-60)
        )

    def online_features(self):
        return [
            {
                "feature_view": view,
                "entity_id": entity_id,
                "event_ts": self.time(),
                "claim_count_30m": self.choice([None, 0, 1, 2, 30]),
                "claim_amount_sum_30m": self.choice(AMOUNTS),
                "claim_amount_avg_30m": self.choice(AMOUNTS[:4]),
            }
            for view in ("member_features", "provider_features", "other_features")
            for entity_id in sorted({*MEMBER_IDS, *PROVIDER_IDS})
            if self.random() < 0.75
        ]

    def score_requests(self):
        rows = [
            {**self.request_fields(), "received_ts": self.time()} for _ in range(200)
        ]
        return self.numbered(self.with_copies(rows, provider_id="hot"), "request_id")

    def decision(self):
        return {
            **self.ids(),
            "ts": self.whole_millisecond(),
            "decision": self.choice(DECISIONS),
            "risk_score": self.choice([*SCORES, *[self.random()] * 5]),
            "model_version": self.choice(MODEL_URIS),
            "features_version": "dev",
        }

    def outcome(self):
        return {
            "ts": self.maybe(self.whole_millisecond()) or EPOCH,
            "claim_id": self.choice([*CLAIM_IDS, "undecided"]),
            "outcome": self.choice(OUTCOMES),
            "payout_amount": self.choice(AMOUNTS[1:]),
        }

    def decision_events(self):
        rows = [self.decision() for _ in range(160)]
        resent = [
            {**row, "ts": self.choice([EPOCH, self.whole_millisecond()])}
            for row in rows[:40]
        ]
        return self.with_copies(rows[15:] + resent)

    def inference_logs(self):
        rows = [self.decision() for _ in range(150)]
        for row in rows:
            latency = self.choice([-3.0, 4.8, 4.8, 1e7, self.uniform(1, 50)])
            row.update(model_uri=row["model_version"], latency_ms=latency)
        return self.with_copies(rows)

    def outcome_events(self):
        return self.with_copies([self.outcome() for _ in range(170)])

    def model_versions(self):
        versions = [
            ("claim-risk", 1, "Archived", at(days=-3.5)),
            ("claim-risk", 2, "Archived", at(-120)),
            ("claim-risk", 3, "Production", at(-60)),
            ("claim-risk", 9, "Production", at(-60)),
            ("claim-risk", 10, "None", None),
            ("unserved", 1, "None", None),
            ("treeless", 1, "Production", at(-5)),
            ("treeless", 2, "Staging", None),
        ]
        columns = ("model_name", "version_no", "stage", "promoted_ts")
        rows = [
            {**dict(zip(columns, version)), "created_ts": at(days=-9)}
            for version in versions
        ]
        return self.numbered(rows, "run_id")

    def model_trees(self):
        rows = [
            {
                "run_id": run_id,
                "tree_no": tree_no,
                "weight": 0.5,
                "nodes": self.nodes(tree_no % 4),
            }
            for run_id in range(1, 7)
            for tree_no in range(8)
        ]
        return self.numbered(rows, "tree_id")

    def nodes(self, depth):
        n_internal_nodes = 2**depth - 1
        return [
            {
                "feature": self.randrange(8) if index < n_internal_nodes else -1,
                "threshold": self.choice([0.0, 0.1, 1.0, 2.0, 75.5]),
                "left_child": 2 * index + 1,
                "right_child": 2 * index + 2,
                "prediction": self.uniform(-1, 1.6),
            }
            for index in range(2 * n_internal_nodes + 1)
        ]


def write_edge_case_tables(output_dir, seed=1):
    """Write all tables using the same seed, so inference logs and decisions mostly match."""
    for name, schema in schemas.TABLE_SCHEMAS.items():
        rows = getattr(EdgeCaseGenerator(seed), name)()
        pq.write_table(make_arrow_table(schema, rows), output_dir / f"{name}.parquet")
    return str(output_dir)


def write_empty_tables(output_dir):
    """Write populated model tables and an empty version of every other table."""
    for name, schema in schemas.TABLE_SCHEMAS.items():
        rows = (
            getattr(EdgeCaseGenerator(1), name)() if name.startswith("model_") else []
        )
        pq.write_table(make_arrow_table(schema, rows), output_dir / f"{name}.parquet")
    return str(output_dir)
