"""Building small tables of made-up invoice lines."""

from basketry.operators.cleaning import RAW_TYPES

KIND = ", ".join(f"{name} {kind}" for name, kind in RAW_TYPES.items())


def line(customer, invoice="1", code="A", units=1, time="2023-01-01 10:00", price=1.0,
         text="MUG", country="France"):
    return (invoice, code, text, units, time, price, None if customer is None else float(customer),
            country)


def lines_frame(spark, rows):
    return spark.createDataFrame(rows, KIND)
