"""Entity specifications: one declarative record per relational table.

A single spec-driven cleaning and merge operator serves all nine tables; the
spec says which column is the key, which orders versions, which times are
shifted to local wall time, which id columns arrive as text, and which
enumerations are restricted.
"""

from __future__ import annotations

from dataclasses import dataclass, field

#: Wall-clock zone of every Silver and Gold time; sources are zoneless UTC.
LOCAL_ZONE = "Asia/Kolkata"

#: Lineage columns every landed Bronze row carries.
RUN_ID = "run_id"
RUN_TS = "run_timestamp"

#: Known business enumerations (lead stages, call outcomes and types, session
#: types, counselor teams, activity types), as the source application defines them.
STAGES = ("NEW", "CONTACTED", "QUALIFIED", "WON")
ACTIVITY_TYPES = ("EMAIL_SENT", "EMAIL_OPENED", "MEETING_SCHEDULED", "MEETING_HELD")
CALL_OUTCOMES = ("CONNECTED", "NO_ANSWER")
CALL_TYPES = ("INBOUND", "OUTBOUND")
SESSION_TYPES = ("INTERVIEW", "CLOSURE")
TEAMS = ("Team A", "Team B")
PLATFORMS = ("facebook", "google")

#: Value that replaces an activity type outside ACTIVITY_TYPES.
OTHER_ACTIVITY = "OTHERS"


@dataclass(frozen=True)
class EntitySpec:
    """How one relational table is landed, cleaned and merged.

    ``columns`` is the source schema in landed order as ``(name, spark type)``;
    id columns listed in ``text_ids`` are landed as text (``'582.0'``) and
    parsed to ``bigint`` on the way to Silver.
    """

    name: str
    key: str
    version: str
    columns: tuple[tuple[str, str], ...]
    shifted: tuple[str, ...] = ()
    text_ids: tuple[str, ...] = ()
    require_version: bool = False
    email: str | None = None
    proper_name_of: str | None = None
    restricted: dict = field(default_factory=dict)
    domains: dict = field(default_factory=dict)
    repeat_group: str | None = None

    @property
    def source(self) -> str:
        return f"mysql_{self.name}"

    @property
    def column_names(self) -> list[str]:
        return [c for c, _ in self.columns]

    @property
    def cursor(self) -> str | None:
        """Extraction cursor: ``updated_at`` if present, else ``created_at``."""
        names = self.column_names
        for c in ("updated_at", "created_at"):
            if c in names:
                return c
        return None

    def landed_ddl(self) -> str:
        """DDL of a landed Bronze row: source columns as landed plus run lineage."""
        cols = [(c, "string" if c in self.text_ids else t) for c, t in self.columns]
        cols += [(RUN_ID, "string"), (RUN_TS, "timestamp_ntz")]
        return ", ".join(f"{c} {t}" for c, t in cols)

    def silver_columns(self) -> list[str]:
        """Silver column order: source columns with derived ones, then lineage."""
        out = []
        for c in self.column_names:
            out.append(c)
            if c == self.proper_name_of:
                out.append("proper_name")
            if self.repeat_group and c == self.version:
                out.append("payment_id_discrepancy")
        return out + ["run_id", "batch_id", "source", "ingested_datetime"]


TS = "timestamp_ntz"

USERS = EntitySpec(
    name="users", key="user_id", version="updated_at",
    columns=(("user_id", "bigint"), ("name", "string"), ("email", "string"),
             ("city", "string"), ("created_at", TS), ("updated_at", TS)),
    shifted=("created_at", "updated_at"), require_version=True,
    email="email", proper_name_of="name")

COUNSELORS = EntitySpec(
    name="counselors", key="counselor_id", version="updated_at",
    columns=(("counselor_id", "bigint"), ("counselor_name", "string"),
             ("team_name", "string"), ("manager_name", "string"), ("updated_at", TS)),
    shifted=("updated_at",), domains={"team_name": TEAMS})

OPPORTUNITIES = EntitySpec(
    name="opportunities", key="opportunity_id", version="updated_at",
    columns=(("opportunity_id", "bigint"), ("user_id", "bigint"),
             ("assigned_counselor_id", "bigint"), ("campaign_id", "bigint"),
             ("stage", "string"), ("created_at", TS), ("updated_at", TS)),
    shifted=("created_at", "updated_at"),
    text_ids=("assigned_counselor_id", "campaign_id"), domains={"stage": STAGES})

LEAD_STATUS_HISTORY = EntitySpec(
    name="lead_status_history", key="id", version="updated_at",
    columns=(("id", "bigint"), ("opportunity_id", "bigint"), ("status", "string"),
             ("updated_at", TS)),
    shifted=("updated_at",), domains={"status": STAGES})

ACTIVITIES = EntitySpec(
    name="activities", key="activity_id", version="activity_date",
    columns=(("activity_id", "bigint"), ("opportunity_id", "bigint"), ("user_id", "bigint"),
             ("campaign_id", "bigint"), ("activity_type", "string"),
             ("activity_date", TS), ("notes", "string")),
    shifted=("activity_date",), text_ids=("campaign_id",),
    restricted={"activity_type": (ACTIVITY_TYPES, OTHER_ACTIVITY)},
    domains={"activity_type": ACTIVITY_TYPES})

CALLS = EntitySpec(
    name="calls", key="call_id", version="call_datetime",
    columns=(("call_id", "bigint"), ("user_id", "bigint"), ("counselor_id", "bigint"),
             ("opportunity_id", "bigint"), ("call_datetime", TS),
             ("duration_seconds", "bigint"), ("call_outcome", "string"),
             ("call_type", "string")),
    shifted=("call_datetime",), text_ids=("counselor_id",),
    domains={"call_outcome": CALL_OUTCOMES, "call_type": CALL_TYPES})

SESSIONS = EntitySpec(
    name="sessions", key="session_id", version="session_datetime",
    columns=(("session_id", "bigint"), ("session_type", "string"),
             ("session_datetime", TS), ("mentor_id", "bigint")),
    shifted=("session_datetime",), text_ids=("mentor_id",),
    domains={"session_type": SESSION_TYPES})

SESSION_ATTENDANCE = EntitySpec(
    name="session_attendance", key="attendance_id", version="joined_at",
    columns=(("attendance_id", "bigint"), ("session_id", "bigint"), ("user_id", "bigint"),
             ("joined_at", TS), ("attended_flag", "boolean")),
    shifted=("joined_at",))

REFUNDS = EntitySpec(
    name="refunds", key="refund_id", version="refund_datetime",
    columns=(("refund_id", "bigint"), ("payment_id", "bigint"), ("refund_amount", "bigint"),
             ("reason", "string"), ("refund_datetime", TS)),
    shifted=("refund_datetime",), repeat_group="payment_id")

#: The nine relational tables, parents before children.
ENTITIES: dict[str, EntitySpec] = {s.name: s for s in (
    USERS, COUNSELORS, OPPORTUNITIES, LEAD_STATUS_HISTORY, ACTIVITIES, CALLS,
    SESSIONS, SESSION_ATTENDANCE, REFUNDS)}

#: Tables extracted incrementally by cursor, and those always extracted whole.
CURSOR_TABLES = ("users", "counselors", "opportunities", "lead_status_history")
FULL_TABLES = ("activities", "calls", "sessions", "session_attendance", "refunds")

#: Feeds delivered as JSON lines.
FEEDS = ("payments", "campaigns")
