"""Declared schemas of the three input tables and of the reconciliation result."""

from pyspark.sql import types as T

MONEY = T.DecimalType(12, 2)
MONEY_TOTAL = T.DecimalType(22, 2)

MEMBERS = T.StructType(
    [
        T.StructField("member_id", T.LongType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("birth_date", T.StringType()),
        T.StructField("gender", T.StringType()),
        T.StructField("member_type", T.StringType()),
        T.StructField("street", T.StringType()),
        T.StructField("postcode", T.IntegerType()),
        T.StructField("city", T.StringType()),
    ]
)

FEES = T.StructType(
    [
        T.StructField("member_type", T.StringType()),
        T.StructField("period", T.IntegerType()),
        T.StructField("fee", MONEY),
        T.StructField("age_band", T.StringType()),
    ]
)

PAYMENTS = T.StructType(
    [
        T.StructField("member_id", T.LongType()),
        T.StructField("amount", MONEY),
        T.StructField("period", T.IntegerType()),
        T.StructField("paid_date", T.StringType()),
    ]
)

RESULT = T.StructType(
    [
        T.StructField("paid_date", T.StringType()),
        T.StructField("period", T.IntegerType()),
        T.StructField("member_id", T.LongType()),
        T.StructField("birth_date", T.DateType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("age_band", T.StringType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("gender", T.StringType()),
        T.StructField("street", T.StringType()),
        T.StructField("postcode", T.IntegerType()),
        T.StructField("city", T.StringType()),
        T.StructField("recorded_type", T.StringType()),
        T.StructField("expected_type", T.StringType()),
        T.StructField("wrong_type", T.BooleanType()),
        T.StructField("fee", MONEY),
        T.StructField("amount", MONEY),
        T.StructField("wrong_amount", T.BooleanType()),
        T.StructField("fee_minus_paid", MONEY),
    ]
)

RESULT_COLUMNS = [f.name for f in RESULT.fields]

# Spreadsheet headers of the three source sheets, in sheet column order, as the clubs write
# them after normalization (spaces deleted, first letter upper case, the rest lower case).
MEMBER_SHEET = "Medlemmer"
FEE_SHEET = "Kontingent"
PAYMENT_SHEET = "Betalinger"
MEMBER_HEADERS = [
    "Medlemsnummer", "Fornavn", "Etternavn", "Fødselsdato", "Kjønn",
    "Medlemstype", "Gateadresse", "Postnummer", "Poststed",
]
FEE_HEADERS = ["Medlemstype", "Periode", "Kontingent", "Aldersgruppe"]
PAYMENT_HEADERS = ["Medlemsnummer", "Beløp", "Periode", "Innbetalt_dato"]

# Report headers of the 19 result columns, in output order, as the report tool expects them.
RESULT_HEADERS = [
    "Innbetalt_dato", "Periode", "Medlemsnummer", "Fødselsdato", "Alder", "Aldersgruppe",
    "Fornavn", "Etternavn", "Kjønn", "Gateadresse", "Postnummer", "Poststed",
    "MedlemstypeGammel", "MedlemstypeNy", "FeilMedlemstype", "Kontingent", "Beløp",
    "FeilBetaling", "Tilbakebetaling",
]

# File names of the three quarantine workbooks delivered for human review.
DUPLICATE_MEMBERS_FILE = "duplikate_medlemmer.xlsx"
DUPLICATE_PAYMENTS_FILE = "duplikate_betalinger.xlsx"
INVALID_BIRTH_DATES_FILE = "invalid_birthdays.xlsx"
