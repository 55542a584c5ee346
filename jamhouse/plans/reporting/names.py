"""Expose an existing warehouse to Spark SQL as temp views, in any session that has its path."""

from jamhouse.plans.reporting.adhoc import register_star_views
from jamhouse.plans.reporting.marts import MARTS
from jamhouse.plans.reporting.models import MODELS, model_table, register_model
from jamhouse.sources.timeline import read_with_time_columns
from jamhouse.sources.warehouse import DATAMART, WAREHOUSE, StarSchema, Warehouse


def register_warehouse(warehouse: Warehouse) -> dict[str, str]:
    """Register the warehouse tables, published marts and models as temp views, and return each view's layer.

    Nothing is rebuilt. Time filters prune weekly partitions, whether they apply to a table's own columns or to the
    joined calendar dimension. The views are snapshots of the tables at registration time; register them again to
    pick up a later load.
    """
    fact_table, *dimension_tables = warehouse.star_tables
    calendar, *dimensions = (
        table.read() if table.exists() else None
        for table in (warehouse.calendar, *dimension_tables)
    )
    star = StarSchema(read_with_time_columns(fact_table), *dimensions)
    layer_by_view = dict.fromkeys(
        register_star_views(star, warehouse.settings, calendar), WAREHOUSE
    )
    for mart in MARTS:
        if warehouse.mart(mart.name).exists():
            read_with_time_columns(warehouse.mart(mart.name)).drop(
                "range_start"
            ).createOrReplaceTempView(mart.name)
            layer_by_view[mart.name] = DATAMART
    for model in MODELS:
        if model.kind == "view" or model_table(warehouse, model).exists():
            register_model(warehouse, model, star)
            layer_by_view[model.name] = model.layer
    return layer_by_view
