"""Raw source tables with their schemas as delivered; some numeric columns arrive as strings."""

from pyspark.sql import types

from tablecraft.sources.tables import Source, build_schema

TEXT = types.StringType()
INT = types.IntegerType()
BIGINT = types.LongType()
DOUBLE = types.DoubleType()
DATE = types.DateType()
TIMESTAMP = types.TimestampNTZType()

_DAILY_REPORT_FIELDS = {
    "location": TEXT,
    "date": DATE,
    "continent": TEXT,
    "population": DOUBLE,
    "new_cases": DOUBLE,
    "total_cases": DOUBLE,
    "new_deaths": TEXT,
    "total_deaths": TEXT,
}

DEATHS = Source("epi_deaths", build_schema(**_DAILY_REPORT_FIELDS))

REVISIONS = Source(
    "epi_revisions",
    build_schema(revision_id=BIGINT, issued_at=TIMESTAMP, **_DAILY_REPORT_FIELDS),
)

VACCINATIONS = Source(
    "epi_vaccinations",
    build_schema(
        location=TEXT,
        date=DATE,
        new_vaccinations=TEXT,
        people_vaccinated=TEXT,
        people_fully_vaccinated=TEXT,
        total_boosters=TEXT,
        median_age=DOUBLE,
        aged_65_older=DOUBLE,
        aged_70_older=DOUBLE,
    ),
)

HOUSING_SALES = Source(
    "housing_sales",
    build_schema(
        unique_id=BIGINT,
        parcel_id=TEXT,
        property_address=TEXT,
        sale_date=TIMESTAMP,
        sale_price=DOUBLE,
        legal_reference=TEXT,
        sold_as_vacant=TEXT,
        owner_address=TEXT,
    ),
)

ORDER_LINES = Source(
    "order_lines",
    build_schema(
        line_pos=BIGINT,
        source_file=TEXT,
        order_id=TEXT,
        product=TEXT,
        quantity_ordered=TEXT,
        price_each=TEXT,
        order_date=TEXT,
        purchase_address=TEXT,
    ),
)

ORDER_CSV_LINES = Source(
    "order_csv_lines", build_schema(line_pos=BIGINT, source_file=TEXT, line=TEXT)
)

FILMS = Source(
    "films",
    build_schema(
        name=TEXT,
        rating=TEXT,
        genre=TEXT,
        year=INT,
        released=TEXT,
        score=DOUBLE,
        votes=DOUBLE,
        director=TEXT,
        writer=TEXT,
        star=TEXT,
        country=TEXT,
        budget=DOUBLE,
        gross=DOUBLE,
        company=TEXT,
        runtime=DOUBLE,
    ),
    multiline=True,
)

# Single-clinic datasets may omit the clinic column.
CLINIC_MONTHS = Source(
    "clinic_monthly",
    build_schema(date=DATE, births=BIGINT, deaths=BIGINT, clinic=TEXT),
    optional=("clinic",),
)

CLINIC_YEARS = Source(
    "clinic_yearly", build_schema(year=INT, births=BIGINT, deaths=BIGINT, clinic=TEXT)
)
