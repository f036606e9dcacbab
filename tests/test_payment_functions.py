"""Test that payment functions called in the same SQL statement reuse one shuffle."""

from decimal import Decimal

from tests.plans import get_physical_plan
from wardlake.metrics.sql_functions import register_functions


def test_total_and_average_join_charges_to_appointments_once(spark, extract):
    amounts = [Decimal("99999999.99"), Decimal("99999999.99"), Decimal("-0.29"), None]
    charges = [
        dict(id_detallecita=n, id_cita=1, pago=amount)
        for n, amount in enumerate(amounts)
    ]
    register_functions(
        spark, extract(cita=[dict(id_cita=1, id_persona=0)], detallecita=charges)
    )
    result_df = spark.sql(
        "SELECT TotalPagadoPersona(id), PromedioPagoPaciente(id) FROM range(1)"
    )
    assert list(map(tuple, result_df.collect())) == [
        (Decimal("199999999.69"), 199999999.69 / 3)
    ]
    assert (
        len(
            {
                line.split("[plan_id=")[1]
                for line in _find_person_shuffles(get_physical_plan(result_df))
            }
        )
        == 1
    )


def _find_person_shuffles(plan: str) -> list[str]:
    return [
        line
        for line in plan.splitlines()
        if "Exchange hashpartitioning(id_persona" in line
    ]
