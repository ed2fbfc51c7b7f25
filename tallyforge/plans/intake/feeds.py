"""Feed definitions for files delivered by sites. A file is assigned to the first feed that matches its name."""

from tallyforge.sources.landing import Feed

CUSTOMERS = Feed(
    "customer", "customer.*", ("serial", "first_name", "last_name", "email")
)

INVENTORY = Feed(
    "inventory",
    "inventarios.*",
    ("inventario_id", "producto_id", "region_id", "stock", "fecha_actualizacion"),
    any_header_case=True,
)

TRAINING = Feed(
    "training",
    ".*training.*",
    (
        "training_id",
        "employee_id",
        "course_name",
        "status",
        "training_date",
        "plan_year",
        "duration_hours",
    ),
)

FEEDS = (CUSTOMERS, INVENTORY, TRAINING)
