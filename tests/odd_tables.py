"""Generate small input tables in which nearly every row is an edge case.

All data is synthetic, including the passwords, tokens and corrupted bytes. Timestamps are aligned
to five-minute intervals so that ties and exact boundary values are common.
"""

import base64
import json
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import at_minute

TIME = pa.timestamp("us", tz="UTC")
LONG = pa.int64()
INT = pa.int32()
TEXT = pa.string()
AUDIT_COLUMNS = {
    "work_order_code": TEXT,
    "log_content": TEXT,
    "job_status": INT,
    "application_id": TEXT,
    "run_id": LONG,
    "phase": INT,
}
COLUMNS = {
    "export_requests": {"run_id": LONG, "submitted_at": TIME, "request_text": TEXT},
    "launch_params": {
        "run_id": LONG,
        **dict.fromkeys(["jar_path", "main_class", "master", "deploy_mode"], TEXT),
        **dict.fromkeys(["driver_memory", "executor_memory", "executor_cores"], TEXT),
        "other_conf": pa.map_(TEXT, TEXT),
    },
    "state_events": {
        "run_id": LONG,
        "seq": LONG,
        "state": TEXT,
        "application_id": TEXT,
        "event_time": TIME,
        "received_at": TIME,
    },
    "launch_errors": {"run_id": LONG, "failed_at": TIME, "message": TEXT},
    "log_files": {"run_id": LONG, "modified_at": TIME, "content": pa.binary()},
    "log_lines": {"run_id": LONG, "line_no": LONG, "line": TEXT, "logged_at": TIME},
    "job_log": AUDIT_COLUMNS,
    "job_log_writes": {**AUDIT_COLUMNS, "written_at": TIME},
    "app_history": {"application_id": TEXT, "body": TEXT},
    "failure_labels": {"run_id": LONG, "cause": TEXT},
    "lineitem": {
        "l_orderkey": LONG,
        "l_tax": pa.float64(),
        "l_shipdate": pa.timestamp("us"),
    },
}
FEEDS_WITH_DUPLICATES = (
    "export_requests",
    "state_events",
    "launch_errors",
    "log_lines",
    "job_log_writes",
)


def encode_base64(body: str | bytes) -> str:
    return base64.b64encode(body if isinstance(body, bytes) else body.encode()).decode()


WORK_ORDERS = ["WO-1"] * 3 + [
    "wo-1",
    "WO-1 ",
    "工单",
    "",
    " \t",
    "\u3000",
    " ",
    "sales",
]
DATA_SETS = [
    "a.x",
    "a.x",
    "a.y",
    "b.x",
    "nodot",
    "",
    ".z",
    "B.x",
    "c.😀",
    "c.\uff5e",
    None,
    7,
]
MALFORMED_BODIES = [
    None,
    "",
    "null",
    "[]",
    '[{"appName":"a"}]',
    '{"appName":"a"} trailing',
    '{"appName":"a"}{"appName":"b"}',
    '{"appName":"a"},{"appName":"b"}',
    '{"appName":"a",}',
    "{'appName':'a'}",
    '{"x":NaN}',
    '{"appName":{"a":1,"a":2}}',
    '{"jobBizId":[]}',
    '{"async":"true"}',
    '{"async":1}',
    '{"dbPassword" \r\n:\t"made-up\\',
    '{"dbPassword":"made\\"up\\\\","more":{"dbPassword":""},"dbPassword":5',
]
LINES = [
    None,
    "",
    "plain words",
    "eyes open",
    " eyJhIjoxfQ==",
    "\ufeffeyJhIjoxfQ==",
    "args [eyJhbGxvd2VkIjp0cnVlfQ==]",
    "token=eyJhbGxvd2VkIjp0cnVlfQ and eyJhbGxvd2VkIjp0c, not eyJshort",
    encode_base64('{"dbUrl":"db","dbUser":"ann","dbPassword":"made-up"}'),
    encode_base64(
        '{"dbUrl":"db","dbUser":"ann","dbUser":"用户","dbPassword":"made-up"}'
    ),
    encode_base64('{"dbUrl":"db","dbUser":"bob","dbPassword":""}'),
    encode_base64('{"dbUrl":"db","dbUser":"bob","dbPassword":5}'),
    encode_base64('{"dbUrl":"db","dbUser":"bob","dbPassword":"made-up"} more'),
    encode_base64(b'{"dbUrl":"db","dbUser":"\xff","dbPassword":"made-up"}'),
    encode_base64('{"dbUrl":"db","dbUser":"cy","dbPassword":"made-up!"}').rstrip("="),
    "25/03/18 10:00:00 INFO Reader: 开始读取 a.x on db03.corp",
    "25/03/18 10:00:01 ERROR Job: ",
    "25/02/30 10:00:00 WARN Clock: no such day",
    "25/03/18 24:00:00 WARN 时钟🚚: no such hour",
    "25/03/18 10:00:00 NOTICE Job: no such level",
    "25/03/18 10:00:00 INFO Job:no space",
    "java.sql.SQLSyntaxErrorException: near x",
    "Caused by: java.sql.SQLException",
    "java.lang.Error",
    "org.example.Outer$InnerException: slice 3 GAVE UP [eyJ",
    "Caused by: java.io.IOException: disk\u2028full\x85\x0c",
    "LonelyException: one word",
    "java.io.IOException\u2028",
    "\tat org.example.Job.run(Job.java:12)  １２３",
    "Exported 10 rows to a.x, Exported 99 rows to b.x",
    "Exported 0 rows to a.x",
    "Exported 000900 rows to a.x",
    "Exported 1234567890123 rows to a.x",
]
SQL_FAILURE_MARKERS = [
    "java.sql.SQLException: 没有权限",
    "java.sql.SQLException: [eyJ",
    "x java.sql.SQLException:",
]
STATES = [
    "CONNECTED",
    "SUBMITTED",
    "RUNNING",
    "RUNNING",
    "RUNNING",
    "UNKNOWN",
    None,
    "finished",
]
FINAL_STATES = ["FINISHED"] * 5 + ["FAILED", "KILLED", "LOST", "FINISHED "]
LOG_CONTENTS = [
    None,
    "",
    "\n",
    "作业导出成功，详情如下：\n\nok",
    'a,"b"\\\r\n\tc\r \n',
    "eyJ\nok\reyJ\n x [ey\n",
    "SQLEXCEPTION\n\nsqlexception, ſqlexception\n********<mask>**********\n权限 gave\nup",
]
ATTEMPTS = [
    {
        "attemptId": "1",
        "startTimeEpoch": 0,
        "endTimeEpoch": 9999999999999,
        "completed": True,
    },
    {"attemptId": 2, "startTimeEpoch": "5", "endTimeEpoch": -1, "completed": False},
    {"startTimeEpoch": 1.0, "endTimeEpoch": 10**13, "completed": "true"},
    {"completed": True, "AttemptId": "x"},
    {"completed": True, "startTimeEpoch": 10**30},
    '{"completed":true}',
    None,
    [{"completed": True}],
]


class _EdgeCaseGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice
        self.rows = {name: [] for name in COLUMNS}

    def chance(self, probability: float) -> bool:
        return self.random.random() < probability

    def work_order(self) -> str:
        return (
            self.pick(WORK_ORDERS)
            if self.chance(0.6)
            else f"WO-{self.random.randrange(60)}"
        )

    def application(self) -> str | None:
        return self.pick([None, "app-0", f"app-{self.random.randrange(40)}"])

    def request(self, run_id: int, minute: int) -> None:
        fields = {
            "appName": self.pick(["sales", "sales", "Sales", "", " ", None, 12, True]),
            "jobBizId": (
                self.work_order() if self.chance(0.9) else self.pick([None, 7, False])
            ),
            "async": self.pick([True, False, None]),
            "source": self.pick([*DATA_SETS, "origin.a", "origin.b"]),
            "sink": self.pick(DATA_SETS),
            "requester": self.pick(["ann", "bob", "", None, ["ann"]]),
            "dbPassword": self.pick(["made-up", 'made"up\\', "", None]),
            "extra": self.pick([{"appName": "inner", "async": 1}, "[ey", 1.5]),
        }
        body = {name: value for name, value in fields.items() if self.chance(0.85)}
        text = json.dumps(
            body, ensure_ascii=self.chance(0.5), indent=self.pick([None, 1])
        )
        if self.chance(0.1):
            text = '{"appName":[],"jobBizId":"first",' + text[1:]
        if self.chance(0.15):
            text = self.pick(MALFORMED_BODIES)
        self.rows["export_requests"].append((run_id, at_minute(minute), text))

    def launch(self, run_id: int) -> None:
        def pick_setting(valid_values: list, invalid_values: list):
            return self.pick(
                [*invalid_values, "", None] if self.chance(0.08) else valid_values
            )

        def pick_memory():
            sizes = ["1g", "2G", "2048m", "1tB", "0512kb"]
            return pick_setting(sizes, ["0g", "2", "1g\n", " 1g", "1.5g"])

        def pick_count():
            return pick_setting(
                ["1", "04", "999999999"], ["0", "-1", "1234567890", "２"]
            )

        extra_conf = {
            "spark.executor.memory": pick_memory(),
            "spark.executor.instances": pick_count(),
            "spark.yarn.queue": pick_setting(["etl", "night"], []),
        }
        if self.chance(0.15):
            extra_conf[self.pick(["Spark.executor.cores", "master", ""])] = (
                pick_setting(["x"], [])
            )
        conf = self.pick(
            [None, [entry for entry in extra_conf.items() if self.chance(0.6)]]
        )
        deploy_mode = pick_setting(["client"], ["Client"])
        values = (
            pick_setting(["a.jar"], []),
            "Main",
            pick_setting(["yarn"], []),
            deploy_mode,
        )
        self.rows["launch_params"].append(
            (run_id, *values, pick_memory(), pick_memory(), pick_count(), conf)
        )

    def events(self, run_id: int, minute: int, count: int) -> None:
        states = [self.pick(STATES) for _ in range(count)] + [self.pick(FINAL_STATES)]
        states += [self.pick(STATES + FINAL_STATES)] if self.chance(0.2) else []
        seq = self.pick([0, 0, 0, 2, -5])
        for state in states:
            received_at = at_minute(minute + self.pick([0, 60, 65, 30_000]))
            event = (
                run_id,
                seq,
                state,
                self.application(),
                at_minute(minute),
                received_at,
            )
            self.rows["state_events"].append(event)
            seq += self.pick([1, 1, 1, 1, 2, 9])
            minute += self.pick([0, 0, 5, 5, 30, 35, 150, -10])

    def log(self, count: int) -> list[str | None]:
        return [
            self.pick(SQL_FAILURE_MARKERS if self.chance(0.02) else LINES)
            for _ in range(count)
        ]

    def shipped(self, run_id: int, minute: int, count: int) -> None:
        line_no = self.pick([0, 0, 0, 3, -9, 2**40])
        for line in self.log(count):
            logged_at = at_minute(minute + self.pick([0, 0, 0, 1_500, 50_000]))
            self.rows["log_lines"].append((run_id, line_no, line, logged_at))
            line_no += self.pick([1, 1, 1, 1, 2, 11])

    def file(self, run_id: int, minute: int) -> None:
        lines = self.log(self.random.randrange(9))
        text = "".join(
            (line or "") + self.pick(["\n", "\r\n", "\r", "\n\n"]) for line in lines
        )
        text = text.rstrip("\r\n") if self.chance(0.3) else text
        encoded = text.encode(self.pick(["utf-8", "gbk"]), "ignore")
        # In the last variant, the marker's first letter is the second byte of a GBK character.
        corrupted_variants = [
            None,
            encoded + b"\xff",
            encoded + b"\xd7",
            b"\x81" + SQL_FAILURE_MARKERS[1].encode(),
        ]
        content = self.pick(corrupted_variants) if self.chance(0.3) else encoded
        self.rows["log_files"].append(
            (run_id, at_minute(minute + self.pick([0, 30_000])), content)
        )

    def routine_export(self, run_id: int, minute: int) -> None:
        """Add a valid, successful run. Some reports require a series of these."""
        row_count_line = (
            f"Exported {self.pick([10, 10, 10, 10, 50, 51, 900])} rows to b.x"
        )
        self.rows["export_requests"].append(
            (run_id, at_minute(minute), '{"source":"a.x","sink":"b.x"}')
        )
        self.rows["state_events"].append(
            (run_id, 0, "FINISHED", None, at_minute(minute), at_minute(minute))
        )
        self.rows["log_lines"].append((run_id, 0, row_count_line, at_minute(minute)))

    def audit_row(self, run_id: int, phase: int, statuses: list) -> tuple:
        values = (self.pick(LOG_CONTENTS), self.pick(statuses), self.application())
        return (self.work_order(), *values, run_id, phase)

    def audit_tables(self, run_ids: list[int]) -> None:
        writes = [
            self.audit_row(run_id, phase, [3, 4, 5, 9])
            for run_id in run_ids
            for phase in (0, 1)
            if self.chance(0.4)
        ]
        for write in writes:
            written_at = at_minute(
                self.pick([0, 1, 2, 6]) * 1_440 + self.pick([0, 5, 1_435])
            )
            self.rows["job_log_writes"].append((*write, written_at))
        statuses = [None, 2, 4, 5, 8]
        existing_rows = [
            self.audit_row(run_id, self.pick([0, 1]), statuses) for run_id in run_ids
        ]
        existing_rows = self.random.sample(existing_rows, 40) + self.random.sample(
            writes, 30
        )
        self.rows["job_log"] = list({row[0]: row for row in existing_rows}.values())

    def history(self) -> None:
        for app_index in range(35):
            body = json.dumps(
                {"attempts": self.random.sample(ATTEMPTS, app_index % 3)}, indent=1
            )
            malformed_bodies = [None, body[:-2], body + "x", "<html>\r\n"]
            malformed_bodies += ['{"attempts":"[1]"}', '{"Attempts":[1]}']
            body = self.pick(malformed_bodies) if self.chance(0.25) else body
            self.rows["app_history"].append((f"app-{app_index}", body))


def write_edge_case_tables(output_dir: Path, seed: int, runs: int = 400) -> None:
    generator = _EdgeCaseGenerator(seed)
    run_ids = sorted(generator.random.sample(range(-50, 10 * runs), runs))
    for index, run_id in enumerate(run_ids):
        minute = (
            generator.pick([0, 1, 2, 9, 15, 21]) * 1_440
            + generator.random.randrange(-12, 36) * 5
        )
        skew_factor = 30 if index % 100 == 0 else 1
        if index % 8 == 7:
            generator.routine_export(run_id, minute)
            continue
        if generator.chance(0.95):
            generator.request(run_id, minute)
        if generator.chance(0.9):
            generator.launch(run_id)
        if generator.chance(0.92):
            generator.events(
                run_id, minute, skew_factor * generator.random.randrange(1, 5)
            )
        if generator.chance(0.08):
            generator.rows["launch_errors"].append(
                (run_id, at_minute(minute + generator.pick([0, 30_000])), None)
            )
        if generator.chance(0.7):
            generator.shipped(
                run_id, minute, skew_factor * generator.random.randrange(1, 12)
            )
        if generator.chance(0.3):
            generator.file(run_id, minute)
        if generator.chance(0.3):
            cause = generator.pick(["bad_sql", "cancelled", None])
            generator.rows["failure_labels"].append((run_id, cause))
        ship_date = generator.pick([None, at_minute(minute).replace(tzinfo=None)])
        generator.rows["lineitem"].append(
            (run_id % 7, generator.pick([None, 0.1]), ship_date)
        )
    if runs:
        generator.audit_tables(run_ids)
        generator.history()
    for name, rows in generator.rows.items():
        if name in FEEDS_WITH_DUPLICATES:
            rows += generator.random.choices(rows, k=len(rows) // 5)
        generator.random.shuffle(rows)
        schema = pa.schema(COLUMNS[name])
        table = pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in rows], schema
        )
        pq.write_table(table, output_dir / f"{name}.parquet")
