"""Feed contracts: per-field rules checked on every row, splitting a feed into accepted and rejected rows.

A contract is a closed object schema: each field has a JSON type (``string``, ``integer``,
``number``), may be optional or nullable, and may carry ``pattern``, ``enum``, ``minimum``,
``exclusiveMinimum`` or ``minLength``. Each broken rule yields one ``field:keyword`` code; a row's
``errors`` array lists them sorted by bytes, and ``motif_rejet`` is the first one.

Typed feeds (Parquet columns) can only break type through a null. JSON documents are checked on
the parsed variant, so a missing key, a JSON null and a mistyped value stay three different
outcomes. Everything is a column expression evaluated row by row: no shuffle, no Python.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ERRORS = "errors"
REASON = "motif_rejet"
# Map from columns to the cell texts that could not be read as the column's type.
UNREADABLE = "cellules_illisibles"


@dataclass(frozen=True)
class Rule:
    """Rules of one contract field."""

    name: str
    type: str
    required: bool = True
    nullable: bool = False
    pattern: str | None = None
    enum: tuple[str, ...] | None = None
    minimum: float | None = None
    exclusive_minimum: float | None = None
    min_length: int | None = None


@dataclass(frozen=True)
class Contract:
    name: str
    fields: tuple[Rule, ...]

    @property
    def declared(self) -> list[str]:
        return [f.name for f in self.fields]


def whole_match(pattern: str) -> str:
    """Anchor a contract pattern so that it must match the whole value (no trailing newline slack)."""
    core = pattern
    if core.startswith("^"):
        core = core[1:]
    if core.endswith("$"):
        core = core[:-1]
    return r"\A(?:" + core + r")\z"


def _code(field: str, keyword: str) -> Column:
    return F.lit(f"{field}:{keyword}")


def _collect(codes: list[Column]) -> Column:
    """Sorted array of the non-null codes (byte order), each rule at most once.

    Most rows break no rule, so a plain conjunction is tested first and the array is only built
    and sorted for rows that break something.
    """
    empty = F.array().cast("array<string>")
    if not codes:
        return empty
    clean = F.lit(True)
    for code in codes:
        clean = clean & code.isNull()
    return F.when(clean, empty).otherwise(F.array_sort(F.array_compact(F.array(*codes))))


def _typed_field_codes(rule: Rule, value: Column, is_string_col: bool) -> list[Column]:
    codes = []
    if not rule.nullable:
        codes.append(F.when(value.isNull(), _code(rule.name, "type")))
    if rule.enum is not None:
        codes.append(F.when(value.isNull() | ~value.isin(list(rule.enum)), _code(rule.name, "enum")))
    if rule.pattern is not None:
        text = value if is_string_col else value.cast("string")
        codes.append(F.when(value.isNotNull() & ~text.rlike(whole_match(rule.pattern)),
                            _code(rule.name, "pattern")))
    if rule.min_length is not None:
        codes.append(F.when(value.isNotNull() & (F.char_length(value) < rule.min_length),
                            _code(rule.name, "minLength")))
    if rule.minimum is not None:
        codes.append(F.when(value.isNotNull() & (value < F.lit(rule.minimum)), _code(rule.name, "minimum")))
    if rule.exclusive_minimum is not None:
        codes.append(F.when(value.isNotNull() & (value <= F.lit(rule.exclusive_minimum)),
                            _code(rule.name, "exclusiveMinimum")))
    return codes


def contract_errors(df: DataFrame, contract: Contract, text_columns: dict[str, Column] | None = None) -> Column:
    """Error codes of a typed row. ``text_columns`` gives the JSON text form of non-string columns
    (dates are checked as ISO text)."""
    text_columns = text_columns or {}
    codes: list[Column] = []
    types = dict(df.dtypes)
    for rule in contract.fields:
        value = text_columns.get(rule.name, F.col(rule.name))
        is_string = rule.name in text_columns or types.get(rule.name) == "string"
        codes.extend(_typed_field_codes(rule, value, is_string))
    return _collect(codes)


def _with_errors(df: DataFrame, columns: list[str], errors: Column) -> DataFrame:
    """``columns`` plus ``errors`` and ``motif_rejet``.

    The codes come out of a one-row generator: a later filter on them (accepted or rejected rows)
    cannot be pushed below it, which would otherwise inline every rule into the filter again.
    """
    judged = df.select(*columns, F.inline(F.array(F.struct(errors.alias(ERRORS)))))
    return judged.withColumn(REASON, F.try_element_at(F.col(ERRORS), F.lit(1)))


def validate(df: DataFrame, contract: Contract, text_columns: dict[str, Column] | None = None,
             unreadable: str | None = None) -> DataFrame:
    """Every input row, unchanged, plus ``errors`` and ``motif_rejet``.

    ``unreadable`` names a map column from columns to cell texts that have no value of the column's type;
    each breaks the type rule, also where the column may be null.
    """
    errors = contract_errors(df, contract, text_columns)
    if unreadable:
        codes = F.transform(F.map_keys(unreadable), lambda name: F.concat(name, F.lit(":type")))
        errors = F.array_sort(F.array_union(errors, codes))
    return _with_errors(df, df.columns, errors)


def accepted(validated: DataFrame) -> DataFrame:
    """Rows without any broken rule, without the verdict columns."""
    return validated.filter(F.size(ERRORS) == 0).drop(ERRORS, REASON, UNREADABLE)


def rejected(validated: DataFrame) -> DataFrame:
    """Rows with at least one broken rule, with their codes and reason."""
    return validated.filter(F.size(ERRORS) > 0)


# JSON documents -------------------------------------------------------------------------------

_INTEGER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")


def _json_type_checks(kind: Column, num: Column) -> dict[str, Column]:
    numeric = kind.isin(*_INTEGER_TYPES) | kind.startswith("DECIMAL") | kind.isin("DOUBLE", "FLOAT")
    integral = (kind.isin(*_INTEGER_TYPES) | kind.rlike(r"^DECIMAL\(\d+,0\)$")
                | (kind.isin("DOUBLE", "FLOAT") & num.isNotNull() & (num == F.floor(num))))
    return {"string": kind == "STRING", "integer": integral, "number": numeric, "_numeric": numeric}


def parsed_object(doc: Column) -> Column:
    """The document as a map of its top-level keys to variant values; null unless it is one JSON object."""
    # The parser stops after the first value. Nothing can follow an object that ends with the text's only closing
    # brace; elsewhere, text that follows shows only inside brackets.
    whole = F.try_variant_get(F.try_parse_json(doc), "$", "map<string,variant>")
    inside = F.try_parse_json(F.concat(F.lit("["), doc, F.lit("]")))
    objects = F.try_variant_get(inside, "$", "array<map<string,variant>>")
    return F.when(F.instr(doc, "}") == F.char_length(doc), whole).when(F.size(objects) == 1, objects[0])


def _field_facts(obj: Column, rule: Rule) -> dict[str, Column]:
    value = obj[rule.name]
    facts = {"t": F.schema_of_variant(value)}
    if rule.type == "string":
        facts["s"] = F.try_variant_get(value, "$", "string")
    else:
        facts["n"] = F.try_variant_get(value, "$", "double")
        if rule.minimum is not None or rule.exclusive_minimum is not None:
            facts["d"] = F.try_variant_get(value, "$", "decimal(38,6)")
    return facts


def _json_codes(rule: Rule, keys: Column, fact) -> list[Column]:
    present = F.array_contains(keys, rule.name)
    kind = fact("t")
    checks = _json_type_checks(kind, fact("n") if rule.type != "string" else F.lit(None).cast("double"))
    codes = []
    if rule.required:
        codes.append(F.when(~present, _code(rule.name, "required")))
    type_ok = checks[rule.type] | (F.lit(rule.nullable) & (kind == "VOID"))
    codes.append(F.when(present & ~type_ok, _code(rule.name, "type")))
    is_string = kind == "STRING"
    if rule.enum is not None:
        codes.append(F.when(present & ~(is_string & fact("s").isin(list(rule.enum))), _code(rule.name, "enum")))
    if rule.pattern is not None:
        codes.append(F.when(present & is_string & ~fact("s").rlike(whole_match(rule.pattern)),
                            _code(rule.name, "pattern")))
    if rule.min_length is not None:
        codes.append(F.when(present & is_string & (F.char_length(fact("s")) < rule.min_length),
                            _code(rule.name, "minLength")))
    for bound, keyword, broken in ((rule.minimum, "minimum", lambda v, b: v < b),
                                   (rule.exclusive_minimum, "exclusiveMinimum", lambda v, b: v <= b)):
        if bound is not None:
            number = F.coalesce(fact("d").cast("double"), fact("n"))
            codes.append(F.when(present & checks["_numeric"] & broken(number, F.lit(float(bound))),
                                _code(rule.name, keyword)))
    return codes


def validate_documents(df: DataFrame, contract: Contract, doc_col: str = "doc") -> DataFrame:
    """Every row plus ``errors`` and ``motif_rejet`` for its JSON document.

    Each document is parsed once into a key-to-variant map; the per-field facts (JSON type, text,
    number) are computed in their own projection, so every rule reads them instead of re-parsing.
    Text that is not one JSON object gives the single code ``doc:parse``. Of a repeated key the last value
    counts.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    cols = df.columns
    with_obj = df.select(*cols, parsed_object(F.col(doc_col)).alias("_obj"))
    facts = []
    for rule in contract.fields:
        for key, expr in _field_facts(F.col("_obj"), rule).items():
            facts.append(expr.alias(f"_{key}_{rule.name}"))
    with_facts = with_obj.select(*cols, "_obj", F.map_keys("_obj").alias("_keys"), *facts)
    keys = F.col("_keys")
    undeclared = F.transform(F.array_except(keys, F.array(*[F.lit(k) for k in contract.declared])),
                             lambda k: F.concat(k, F.lit(":additionalProperties")))
    codes = []
    for rule in contract.fields:
        codes.extend(_json_codes(rule, keys, lambda key, r=rule: F.col(f"_{key}_{r.name}")))
    errors = F.when(F.col("_obj").isNull(), F.array(F.lit("doc:parse"))).otherwise(
        F.array_sort(F.array_compact(F.concat(undeclared, F.array(*codes)))))
    return _with_errors(with_facts, cols, errors)


# The ten feed contracts -----------------------------------------------------------------------

def _ints(*names, minimum=1):
    return tuple(Rule(n, "integer", minimum=minimum) for n in names)


ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"

# Allowed customer segments, product families, account natures and log enums, as the feeds spell them.
SEGMENTS = ("Grand compte", "PME", "Particulier", "Revendeur")
FAMILIES = ("Électronique", "Mobilier", "Textile", "Alimentaire", "Cosmétique")
NATURES = ("charge", "produit")
EVENT_TYPES = ("login", "view_product", "add_to_cart", "purchase_attempt", "purchase_success", "error")
LEVELS = ("info", "warning", "error")
ANOMALY_FLAGS = ("0", "1", "")

CUSTOMER = Contract("dim_client", (
    Rule("client_id", "integer", minimum=1),
    Rule("code", "string", pattern=r"^CLI[0-9]{5}$"),
    Rule("libelle", "string", min_length=1),
    Rule("segment", "string", enum=SEGMENTS),
    Rule("siret", "string", pattern=r"^[0-9]{14}$"),
))

PRODUCT = Contract("dim_produit", (
    Rule("produit_id", "integer", minimum=1),
    Rule("code", "string", pattern=r"^PRD[0-9]{4}$"),
    Rule("libelle", "string", min_length=1),
    Rule("famille", "string", enum=FAMILIES),
))

SALE = Contract("fact_ventes_reel", (
    *_ints("vente_id"),
    Rule("date", "string", pattern=ISO_DATE),
    *_ints("centre_cout_id", "compte_id", "produit_id", "client_id"),
    Rule("montant_reel", "number", exclusive_minimum=0),
    Rule("quantite", "integer", minimum=1),
))

CENTRE = Contract("dim_centre_cout", (
    Rule("centre_cout_id", "integer", minimum=1),
    Rule("code", "string", pattern=r"^CC[0-9]{3}$"),
    Rule("libelle", "string", min_length=1),
    Rule("responsable", "string", min_length=1),
    Rule("centre_parent_id", "integer", required=False, nullable=True),
))

ACCOUNT = Contract("dim_compte", (
    Rule("compte_id", "integer", minimum=1),
    Rule("code_compte", "string", pattern=r"^[0-9]{4}$"),
    Rule("libelle", "string", min_length=1),
    Rule("nature", "string", enum=NATURES),
))

VERSION = Contract("dim_version_budget", (
    Rule("version_id", "integer", minimum=1),
    Rule("libelle", "string", min_length=1),
    Rule("date_validation", "string", pattern=ISO_DATE),
))

BUDGET = Contract("fact_budget", (
    *_ints("budget_id"),
    Rule("periode", "string", pattern=ISO_DATE),
    *_ints("centre_cout_id", "compte_id", "version_id"),
    Rule("montant_budget", "number", exclusive_minimum=0),
))

FORECAST = Contract("fact_forecast", (
    *_ints("forecast_id"),
    Rule("periode_cible", "string", pattern=ISO_DATE),
    Rule("date_revision", "string", pattern=ISO_DATE),
    *_ints("centre_cout_id", "compte_id"),
    Rule("montant_forecast", "number", exclusive_minimum=0),
))

ERP_LINE = Contract("erp_vente_ligne", (
    Rule("cdsoc", "string", pattern=r"^[0-9]{4}$"),
    Rule("numpce", "string", pattern=r"^V[0-9]{6}$"),
    Rule("cdcli", "string", pattern=r"^([0-9]{5}|CLI[0-9]+)$"),
    Rule("rscli", "string", min_length=1),
    Rule("cdcc", "string"),
    Rule("cdcpt", "string", pattern=r"^[0-9]{6}$"),
    Rule("dtpce", "string", pattern=r"^(0[1-9]|[12][0-9]|3[01])/(0[1-9]|1[0-2])/[0-9]{4}$"),
    Rule("qte", "string", pattern=r"^[0-9]+$"),
    Rule("mtht", "string", pattern=r"^-?[0-9]+,[0-9]{2}$"),
    Rule("mttva", "string", pattern=r"^-?[0-9]+,[0-9]{2}$"),
    Rule("mtttc", "string", pattern=r"^-?[0-9]+,[0-9]{2}$"),
    Rule("flgano", "string", enum=ANOMALY_FLAGS),
))

EVENT = Contract("app_events", (
    Rule("timestamp", "string"),
    Rule("event_type", "string", enum=EVENT_TYPES),
    Rule("niveau", "string", enum=LEVELS),
    Rule("client_id", "integer", minimum=1),
    Rule("session_id", "string", min_length=1),
    Rule("user_agent", "string", min_length=1),
    Rule("produit_id", "integer", required=False, minimum=1),
    Rule("message", "string", required=False, min_length=1),
))
