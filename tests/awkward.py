"""Generate small random tables covering the edge cases that the schemas allow.

The tables contain ties, duplicates, nulls, non-finite numbers, pre-1970 timestamps and dangling
foreign keys, and each is skewed toward one hot key. All content, including the corrupted text and
the credentials, is synthetic test data.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator
from random import Random

from kerbstone.model.pages import GRAPHICS, PAGE_KINDS, PHYSICS, STATIC
from tests import builders as b

NON_FINITE_VALUES = (None, math.nan, math.inf, -math.inf)
TOPICS = (PHYSICS.topic, GRAPHICS.topic, STATIC.topic, "odd.topic")
USERS = ("ann", "bob", "cy", "dee", "eve", "σοφίασ")
MACHINES = tuple(f"rig-{i}" for i in range(8))
WEEK = 7 * b.DAY


class EdgeCaseGenerator(Random):
    """Generates edge-case rows, with one method per table."""

    def mostly(
        self, default: object, *edge_cases: object, share: float = 0.1
    ) -> object:
        return self.choice(edge_cases) if self.random() < share else default

    def skewed(self, options: tuple) -> object:
        return options[0] if self.random() < 0.35 else self.choice(options)

    def with_repeats(self, rows: list[dict]) -> list[dict]:
        return (
            rows + self.choices(rows, k=len(rows) // 8) + [rows[0]] * (len(rows) // 4)
        )

    def number(self, low: float, high: float) -> float | None:
        return self.mostly(
            round(self.uniform(low, high), 2), *NON_FINITE_VALUES, 0.0, -0.0, -2.0
        )

    def numbers(self, count: int, low: float, high: float) -> list | None:
        values = [
            self.number(low, high) for _ in range(self.mostly(count, 0, 2, count + 1))
        ]
        return self.mostly(values, None, share=0.03)

    def physics(self) -> dict:
        wheel_fields = (
            "WheelPressure",
            "TyreCoreTemp",
            "WheelSlip",
            "BrakeTemp",
            "PadLife",
            "DiscLife",
        )
        return {name: self.numbers(4, 20, 90) for name in wheel_fields} | {
            "Gas": self.number(0, 1.1),
            "Brake": self.choice([0.0, self.number(0, 1)]),
            "SteerAngle": self.number(-1, 1),
            "SpeedKmh": self.number(0, 250),
            "Fuel": self.number(1, 60),
            "Gear": self.mostly(self.randint(0, 6), None),
            "RPM": self.mostly(self.randint(0, 9000), None),
            "CarDamage": self.numbers(5, 0, 3),
            "TyreContactPoint": [
                self.numbers(3, -9, 9) for _ in range(self.mostly(4, 1))
            ],
        }

    def graphics(self, progress: float) -> dict:
        return {
            "CompletedLaps": self.mostly(
                int(progress), None, 2**31 - 1, -(2**31), share=0.04
            ),
            "NormalizedCarPosition": self.mostly(
                progress % 1, *NON_FINITE_VALUES, 1.0, 0.5, -3.0, 1e30
            ),
            "ICurrentTime": self.mostly(int(progress % 1 * 90_000), None),
            "ILastTime": self.mostly(
                90_000 + 50 * self.randint(0, 30), None, 0, 2**31 - 1
            ),
            "IBestTime": self.choice([89_000, 90_000, 0, 2**31 - 1, None]),
            "CurrentSectorIndex": int(progress % 1 * 3),
            "LastSectorTime": self.mostly(
                self.randint(29_000, 31_000), None, 0, 2**31 - 1
            ),
            "IsValidLap": self.mostly(1, 0, None, share=0.02),
            "IsInPitLane": self.mostly(int(progress % 4 < 0.5), 1, 2, None, share=0.03),
            "IsInPit": self.choice([0, 1, None]),
            "CurrentTyreSet": self.mostly(int((progress + 3.7) // 4), None, share=0.3),
            "RainIntensity": self.mostly(int(progress // 2 % 2), None, share=0.5),
            "RainTyres": self.mostly(0, 1, None),
            "Status": self.mostly(2, 3, 7, None),
            "Session": self.randint(-2, 10),
            "Flag": self.choice([0, 0, 2, 2, 12, None]),
            "Penalty": self.mostly(0, None, *range(24), share=0.4),
            "Position": self.mostly(3, None),
            "ActiveCars": self.choice([None, -1, 0, 2, 3, 60]),
            "CarID": self.mostly(
                [self.choice([4, 5, 6, None]) for _ in range(3)], None, []
            ),
            "PlayerCarID": self.mostly(5, None),
            "CarCoordinates": [
                self.numbers(3, -500, 500) for _ in range(self.mostly(3, 1))
            ],
        }

    def telemetry_events(self) -> Iterator[dict]:
        session_lengths = {
            "hot": 700,
            "1a": 150,
            "2b": 150,
            "9c": 150,
            "old": 80,
            "": 40,
            "no_session": 9,
        }
        record_ids = iter(self.sample(range(10_000), 4000))
        for session_id, length in session_lengths.items():
            start = (
                -(b.START_MS // 1000) - 100
                if session_id == "old"
                else self.randint(-900, 900)
            )
            user = self.choice(USERS[:3])
            track = self.choice(["hill", "lake"])
            for step in range(length):
                seconds = start + step // 3 * 7 + self.mostly(0, 0.001, 400, share=0.03)
                kind = self.choices(PAGE_KINDS, [5, 5, 1])[0]
                payloads = {
                    "physics": self.physics(),
                    "graphics": self.graphics(step / 16),
                    "statics": {
                        "Track": self.mostly(track, "", None, share=0.3),
                        "CarModel": self.mostly(
                            "coupe", "", None, "Coupe ", "van", share=0.2
                        ),
                    },
                }
                payload_columns = self.mostly(
                    [kind.column], [], ["physics", "graphics"], share=0.05
                )
                for _ in range(self.mostly(1, 2, 3)):
                    yield b.event(
                        next(record_ids),
                        seconds,
                        topic=self.mostly(kind.topic, *TOPICS, share=0.05),
                        event_id=str(step - self.mostly(0, 1, 2)),
                        session_id=session_id,
                        usuario_id=self.mostly(user, "", "unknown", "dee", share=0.05),
                        schema_version=self.randint(0, 3),
                        received_at=b.at(
                            seconds + self.choice([0, 1, 1, 300, 650, -400, -900])
                        ),
                        **{column: payloads[column] for column in payload_columns},
                    )

    def json_payload(self) -> dict:
        edge_cases = (
            None,
            "7",
            7,
            7.0,
            2**31,
            True,
            [],
            [[1.5]],
            [None],
            ["x"],
            {"a": {}},
            'a"}{\\',
        )
        defaults = {
            "PacketID": 7,
            "SpeedKmh": 88.5,
            "CompletedLaps": 3,
            "Track": "hill",
        }
        defaults["TyreContactPoint"] = [[1, 2.5], []]
        payload = {
            key: self.mostly(value, *edge_cases) for key, value in defaults.items()
        }
        payload.pop(self.mostly(None, *defaults, share=0.3), None)
        payload["CurrentTyreSet"] = len(payload)
        unknown_field = {
            self.choice(["speedkmh", "é", "x:y", *"abcdefgh"]): self.choice(edge_cases)
        }
        return payload | self.mostly({}, unknown_field, share=0.2)

    def json_envelope(self) -> dict:
        ids = {
            "usuario_id": self.skewed(("ann", "", "007", "a/b=c {x},*%41", " é")),
            "session_id": self.skewed(("s1", "", "s2")),
        }
        seconds = self.choice([0, 0, 299.999, 300, -1, -(b.START_MS // 1000) - 1])
        body = b.envelope(
            self.randint(1, 6), seconds, **ids, payload=self.json_payload()
        )
        key = self.choice([*body, "note"])
        mutated = body | {
            key: self.choice([None, None, 5, 1.5, "5", "", [], {}, False])
        }
        return self.mostly(
            body, mutated, {k: v for k, v in body.items() if k != key}, share=0.25
        )

    def topic_messages(self) -> list[dict]:
        rows = []
        for offset in self.sample(range(400), 260):
            text = json.dumps(
                self.json_envelope(), separators=self.choice([(",", ":"), None])
            )
            body = self.mostly(
                text, text[:-1], text + "x", "", "null", "[]", "7", b"\xff{}"
            )
            value = b.framed(body, self.choice([1, 2, 2, 3, 6, 9, 0, 2**32 - 1]))
            rows.append(
                b.message(
                    offset,
                    self.mostly(value, None, b"", value[:4], b"\x01" + value[1:]),
                    self.choice([0, 1, 1, b.DAY - 0.001, b.DAY, 3 * b.DAY]),
                    topic=self.skewed(TOPICS),
                    partition_no=self.skewed((0, 1)),
                    msg_key=self.choice([b"ann:1", b"", None, b"\xff", "é".encode()]),
                )
            )
        return self.with_repeats(rows)

    def schema_registry(self) -> list[dict]:
        points_type = {"type": "array", "items": {"type": "array", "items": "float"}}
        base_fields = [
            {"name": "PacketID", "type": "int"},
            {"name": "SpeedKmh", "type": "float"},
        ]
        added_fields = [
            {"name": "CompletedLaps", "type": "int", "default": 0},
            {"name": "Track", "type": "string", "default": ""},
            {"name": "TyreContactPoint", "type": points_type, "default": []},
        ]
        return [
            b.registration(PHYSICS.topic, 1, base_fields),
            b.registration(PHYSICS.topic, 2, base_fields + added_fields, version=10),
            b.registration("mirror", 2, base_fields, version=4),
            b.registration(GRAPHICS.topic, 3, added_fields),
            b.registration(STATIC.topic, 2**32, base_fields),
            b.registration("", 6, [])
            | {"subject": "odd.topic-key", "schema_text": '"string"'},
            b.registration("plain", 9, []) | {"schema_text": '"string"'},
        ]

    def page_captures(self) -> Iterator[dict]:
        for step, capture_id in enumerate(self.sample(range(1000), 300)):
            kind = self.skewed(PAGE_KINDS)
            packet_id = self.mostly(step // 2, 0, -1, 2**31 - 1, -(2**31), share=0.04)
            values = {
                "PacketID": packet_id,
                "Gas": math.nan,
                "Track": 'a{"}',
                "CarModel": "NaN",
            }
            run_id = self.skewed((1, 1, 2, 3))
            row = b.capture(capture_id, step // 3 - 50.0005, kind, run_id, **values)
            page = row["page_bytes"]
            yield row | {
                "page_kind": self.mostly(kind.name, "Physics", "", share=0.03),
                "page_bytes": self.mostly(
                    page, None, b"", page[1:], page + b"\0", share=0.05
                ),
            }

    def user_file(self) -> str | None:
        users = [
            self.mostly(user, {}, {"id": user, "email": None}) for user in USERS[:3]
        ]
        active_user_id = self.choice(["ann", "ann", "ann", "bob", "nobody", "", None])
        text = b.user_file_text(
            active_user_id, *self.choices(users, k=self.randint(0, 5))
        )
        wrong_types = [
            b.user_file_text("ann", {"id": 5}),
            b.user_file_text("", {"created_at": "x"}),
        ]
        edge_cases = (
            None,
            "",
            "{}",
            "[]",
            "null",
            '{"users": [null]}',
            '{"users": 1}',
            text[:-3],
        )
        return self.mostly(text, *edge_cases, *wrong_types, share=0.25)

    def window_file(self) -> str | None:
        records = [self.json_envelope() for _ in range(self.randint(0, 3))]
        fields = {
            "topic": self.choice(TOPICS),
            "session_id": self.choice(["s1", "no_session"]),
        }
        edge_cases = (
            {"start": "soon"},
            {"end": None},
            {"topic": 5},
            {"schema_versions": ["1"]},
        )
        text = b.window_text(
            self.mostly(records, None, [None], [1]),
            **fields
            | self.mostly({"schema_versions": [1]}, {}, *edge_cases, share=0.2),
        )
        return self.mostly(text, None, "", text[:-1], f"[{text}]")

    def stored_files(self) -> Iterator[dict]:
        file_ids = iter(self.sample(range(1000), 200))
        for _ in range(120):
            source_fields = {
                "run_id": self.skewed((1, 2, None)),
                "machine_uid": self.skewed(MACHINES),
            }
            source_fields["machine_uid"] = self.mostly(
                source_fields["machine_uid"], None
            )
            seconds = self.randint(-45, 40) - 0.0005
            yield b.file_snapshot(
                next(file_ids), seconds, self.user_file(), **source_fields
            )
        for file_id in file_ids:
            file_name = f"{self.randint(0, 30)}.{self.mostly('wal', 'tmp')}"
            yield b.window_file(file_id, file_name, self.window_file())

    def delivery_log(self) -> list[dict]:
        event_kinds = "enqueue publish_ok publish_error retry_ok retry_error buffered buffer_error ack x"
        rows = [
            b.journal_row(
                log_id,
                self.choices(event_kinds.split(), [1, 3, 4, 1, 1, 4, 1, 1, 1])[0],
                self.randint(-40, 70),
                run_id=self.skewed((1, 2)),
                topic=self.skewed((*TOPICS, "", "\u3000")),
                messages=self.randint(0, 9),
                message_id=self.mostly(f"m{self.randint(0, 70)}", None),
                message_key=self.choice(
                    ["ann:1", "\u00a0ann:2\t", "\u200b", " ", "", None]
                ),
                payload=self.choice([b"body", b"\x00\xff", b"", None]),
            )
            for log_id in self.sample(range(1000), 400)
        ]
        return self.with_repeats(rows)

    def app_users(self) -> list[dict]:
        return [b.account(user) for user in USERS]

    def machines(self) -> list[dict]:
        return [
            b.machine(uid, device_name=self.choice(["Desk", None]))
            for uid in MACHINES[:6]
        ]

    def lifetime(self) -> dict:
        revocation = {
            "revoked_at": b.at(self.randint(-900, 900)),
            "revoked_reason": "logout",
        }
        expires_at = b.at(WEEK + self.choice([-0.001, 0, 20, 40, b.DAY, b.DAY]))
        return {"expires_at": expires_at} | self.mostly({}, revocation, share=0.25)

    def auth_sessions(self) -> Iterator[dict]:
        for i in range(24):
            user = self.choice([*USERS, "gone"])
            created_at = b.at(self.randint(-900, 3000) + 0.0005)
            lifecycle_fields = {"created_at": created_at} | self.lifetime()
            yield b.login_session(f"s{i}", user, MACHINES[i % 8], **lifecycle_fields)
        for i in range(40):
            user = f"guest{self.randint(0, 30)}"
            uid = f"venue{self.randint(0, 30)}"
            yield b.login_session(f"g{i}", user, uid)
        for i, seconds in enumerate([WEEK - b.DAY, WEEK - 100]):
            yield b.login_session(f"late{i}", "ann", "venue0", created_at=b.at(seconds))

    def refresh_tokens(self) -> Iterator[dict]:
        for i in range(120):
            successor_id = self.mostly(
                f"id-t{i + 1}", None, f"id-t{self.randint(0, 130)}", f"id-t{i}"
            )
            user = self.choice([*USERS, "gone"])
            session_id = f"s{i % 26}"
            lifecycle_fields = {"replaced_by_token_id": successor_id} | self.lifetime()
            yield b.token(f"t{i}", session_id, user, **lifecycle_fields)

    def auth_requests(self) -> list[dict]:
        rows = []
        for request_id in self.sample(range(2000), 420):
            user = self.skewed((*USERS, "new", "iris", "zed"))
            token_index = self.randint(0, 40)
            email = f"{user}@example.com"
            uid = MACHINES[token_index % 26 % 8]
            unnormalized_email = f"\u2003{email.replace('i', 'İ').upper()}\n"
            endpoint = self.choice(
                ["register", "login", "login", "refresh", "refresh", "logout"]
            )
            request_fields = {
                "email": self.mostly(
                    email,
                    unnormalized_email,
                    unnormalized_email,
                    user,
                    "",
                    None,
                    share=0.3,
                ),
                "display_name": self.mostly(
                    "Name", None, " ", "é" * 60, "é" * 61, share=0.3
                ),
                "password_bytes": self.mostly(8, 7, 0, None),
                "password_hash": self.mostly(f"hash-of-{user}", "wrong", None),
                "machine_uid": self.mostly(
                    uid, f" {uid}\u0085", "RIG-0", "m" * 256, None
                ),
                "device_name": self.choice([None, "", "\t", " Sim ", "Den"]),
                "refresh_token": self.mostly(
                    f"t{token_index}", f" t{token_index}", "unknown", "", None
                ),
            }
            # Schedule most refreshes before the logins that would revoke their sessions.
            seconds = WEEK + self.randint(-20 if endpoint == "refresh" else 10, 45)
            rows.append(b.request(request_id, seconds, endpoint, **request_fields))
        return self.with_repeats(rows)

    def car_specs(self) -> list[dict]:
        return [
            {
                "car_model": "coupe",
                "car_name": "Coupe",
                "car_class": "GT",
                "brake_front": 7.5,
            },
            {"car_model": "van", "car_name": "Van"},
        ]


def generate_edge_case_rows(table: str, seed: int = 0) -> list[dict]:
    generator = EdgeCaseGenerator(f"{table} {seed}")
    rows = list(getattr(generator, table)())
    generator.shuffle(rows)
    return rows
