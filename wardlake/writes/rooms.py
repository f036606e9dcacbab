"""Allocate rooms to admissions, handling unavailable rooms and late-arriving requests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlake.operators.joins import skew_aware_join
from wardlake.operators.scratch import materialize
from wardlake.sources import Change, Database, RangedTable
from wardlake.writes import outcomes
from wardlake.writes.requests import ADMIT_IF_AVAILABLE, WriteTarget

# State table: the earliest streamed request for each room that was allocated while available.
ROOM_HOLDERS = RangedTable(
    "room_holders",
    """id_habitacion bigint, seq bigint, id_paciente bigint, id_medico bigint, fechaingreso date,
    guarded boolean, id_hospitalizacion bigint""",
    ["id_habitacion"],
)


def stage_occupied_rooms(
    db: Database, new_stays: DataFrame, rooms: DataFrame | None = None
) -> Change:
    """Stage an upsert marking each new stay's room as unavailable, writing only changed rows."""
    rooms = (db["habitacion"] if rooms is None else rooms).filter(
        "disponible IS NOT FALSE"
    )
    matched = rooms.join(
        new_stays.select("id_habitacion").distinct(), "id_habitacion", "left_semi"
    )
    occupied = matched.withColumn("disponible", F.lit(False))
    return db.stage_upsert("habitacion", occupied, ["id_habitacion"])


class RoomAllocator:
    """Allocate rooms to a batch of admission requests.

    A room stays available until its first valid admission, whether or not that request is guarded
    (conditional on availability). With ``allow_preemption``, an occupied room also counts as
    available to requests with a lower ``seq`` than its current holder. The first valid request per
    room is computed once and determines the rejections, new holders and preempted holders.
    """

    def __init__(self, db: Database, admissions: DataFrame, allow_preemption: bool):
        self._db = db
        self._admissions = materialize(admissions)
        holders = ROOM_HOLDERS.read(db).limit(0)
        if allow_preemption:
            holders = ROOM_HOLDERS.near(db, self._admissions)
        first_claim = F.expr(
            f"min(seq) FILTER (WHERE {outcomes.IS_ACCEPTED}) AS first_claim"
        )
        claims = self._admissions.groupBy("id_habitacion").agg(first_claim)
        rooms = _get_candidate_rooms(db, holders).join(claims, "id_habitacion")
        self._rooms = materialize(rooms) if allow_preemption else rooms

    def decided(self) -> DataFrame:
        """Return the requests, marking guarded ones as rejected if their room is unavailable.

        Availability is checked before the other arguments, so this rejection takes precedence.
        """
        taken_by = "least(first_claim, holder.seq) AS taken_by"
        rooms = self._rooms.selectExpr("id_habitacion", "true AS free", taken_by)
        return outcomes.override_status(
            skew_aware_join(self._admissions, rooms, ["id_habitacion"]),
            f"operacion = '{ADMIT_IF_AVAILABLE}' AND (free IS NULL OR seq > taken_by)",
            outcomes.ROOM_UNAVAILABLE,
            "format_string('room %s is not available', id_habitacion)",
        ).drop("free", "taken_by")

    def stage_holders(
        self, outcomes_with_ids: DataFrame, target: WriteTarget
    ) -> list[Change]:
        """Stage an upsert of each room's new holder, with the stay ID from its outcome."""
        allocated = self._rooms.filter("holder IS NULL OR first_claim < holder.seq")
        accepted = outcomes_with_ids.filter(target.is_addressed).filter(
            outcomes.IS_ACCEPTED
        )
        first_claims = allocated.selectExpr("id_habitacion", "first_claim AS seq")
        holders = accepted.join(first_claims, first_claims.columns, "left_semi").select(
            "seq",
            *target.values(),
            F.expr(f"operacion = '{ADMIT_IF_AVAILABLE}' AS guarded"),
            F.expr("new_id AS id_hospitalizacion"),
        )
        return [ROOM_HOLDERS.stage_upsert(self._db, holders)]

    def stage_withdrawals(self) -> list[Change]:
        """Stage stay deletes and rejections for guarded requests preempted by a lower ``seq``."""
        db = self._db
        if not db.has(ROOM_HOLDERS.name):
            return []
        reallocated = self._rooms.filter("holder.guarded AND first_claim < holder.seq")
        preempted = reallocated.selectExpr("holder.*", "first_claim AS winner")
        min_seq, max_seq = preempted.agg(F.min("seq"), F.max("seq")).first()
        if min_seq is None:
            return []
        rejected = outcomes.override_status(
            db.read(outcomes.REQUEST_OUTCOMES_TABLE)
            .filter(F.col("seq").between(min_seq, max_seq))
            .join(preempted.select("seq", "winner"), "seq")
            .withColumn("new_id", F.lit(None).cast("bigint")),
            "true",
            outcomes.ROOM_UNAVAILABLE,
            "format_string('displaced by call %s, which arrived late', winner)",
        )
        return [
            db.stage_delete("hospitalizacion", preempted.select("id_hospitalizacion")),
            db.stage_upsert(
                outcomes.REQUEST_OUTCOMES_TABLE, rejected.drop("winner"), ["seq"]
            ),
        ]


def _get_candidate_rooms(db: Database, holders: DataFrame) -> DataFrame:
    """Return available rooms, plus occupied rooms that have a recorded ``holder``."""
    holder_structs = holders.select("id_habitacion", F.struct("*").alias("holder"))
    return (
        db["habitacion"]
        .join(holder_structs, "id_habitacion", "left")
        .filter("disponible OR holder IS NOT NULL")
        .selectExpr("id_habitacion", "IF(disponible, NULL, holder) AS holder")
    )
