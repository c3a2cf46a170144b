"""The ordered semantic-type rules.

Each rule is a predicate on a cell value and yields a label.  A value gets
the label of the first rule (lowest priority number) it satisfies, else
``other``.  Three kinds of rule exist:

* ``regex`` - the whole value matches a pattern (case-sensitive; ``\\d``,
  ``\\w`` and ``\\s`` are Unicode classes; ``.`` is anything but a line feed;
  one final line feed may follow).  Evaluated by Spark's ``rlike``.
* ``value`` - the lower-cased value scores **more than** 0.75 against a term.
* ``token`` - some whitespace-separated token scores **at least** 0.75.

Scores are Ratcliff/Obershelp similarities (``functions.similarity``).
Dictionary rules read their terms from the term table under the rule's
label; the other fuzzy rules carry their short term lists here.
"""

from __future__ import annotations

from dataclasses import dataclass, field

REGEX, VALUE, TOKEN = "regex", "value", "token"
OTHER = "other"


@dataclass(frozen=True)
class Rule:
    priority: int
    label: str
    kind: str
    pattern: str | None = None
    terms: tuple[str, ...] | None = None  # None: terms come from the dictionary
    upper_first: bool = False
    name: str = field(default="", compare=False)


# Regex bodies of the shape rules.  The person-name and website patterns are
# written without nested ambiguous repeats (possessive, unambiguous forms
# accepting the same strings), so long non-matching values fail in linear
# time instead of backtracking exponentially.
ZIP_PATTERN = r"\d{5}(?:-\d{4})?"
PHONE_PATTERN = r"\D?\d{3}\D?\D?\d{3}\D?\d{4}"
EMAIL_PATTERN = r".+@[^.].*\.[a-z]{2,}"
COORDINATE_PATTERN = r"\([-+]?\d{1,2}\.\d+,\s*[-+]?\d{1,3}(?:\.\d+)?\)"
ADDRESS_PATTERN = r"\d{3,}\s?\w{0,5}\s[a-zA-Z]{2,30}\s[a-zA-Z]{2,15}\.?\s?\w{0,5}"
WEBSITE_PATTERN = (r"(?:https?://)?+(?:[a-zA-Z0-9]++(?:-[a-zA-Z0-9]++)*+\.)++"
                   r"\w{2,}+(?:/\S*+)?+")
PERSON_NAME_PATTERN = r"[a-zA-Z]{3,}+(?:\s++[a-zA-Z]{3,}+)*+\s*+"

# Term lists of the fuzzy rules that do not use the dictionary table.
BOROUGH_TERMS = ("brooklyn", "bronx", "manhattan", "queens", "staten island")
STREET_TERMS = ("AVE", "AVENUE", "STREET", "ST", "BOULEVARD", "BLVD")
SUBJECT_TERMS = ("MATH", "MATH A", "MATH B", "US HISTORY", "SCIENCE", "ENGLISH",
                 "SOCIAL STUDIES")
SCHOOL_TERMS = ("SCHOOL", "SCHOO")
COLLEGE_TERMS = ("ACADEMY", "COLLEGE", "TECHNOLOGY")
VEHICLE_TYPE_TERMS = ("SEDAN", "AMBULANCE", "TRUCK", "BICYCLE", "BUS", "CONVERTIBLE",
                      "MOTORCYCLE", "VEHICLE", "MOPED", "SCOOTER", "TAXI", "PEDICAB",
                      "BOAT", "VAN")
SCHOOL_LEVEL_TERMS = ("K-2", "MIDDLE", "ELEMENTARY", "HIGH", "K-3", "K-4", "K-5", "K-6",
                      "K-7", "K-8", "K-9", "K-10", "K-11", "K-12")
BUSINESS_TERMS = ("DELI", "PIZZA", "RESTAURANT", "CHINESE", "SHUSHI", "BAR", "SNACK",
                  "CAFE", "COFFEE", "KITCHEN", "GROCERY", "FOOD", "FARM", "MARKET", "WOK",
                  "GOURMET", "BURGER", "LAUNDROMAT", "WINE", "LIQUORS", "GARDEN", "DINER",
                  "CUISINE", "PLACE", "CLEANERS", "PIZZERIA")
BUILDING_CLASS_TERMS = ("R0-CONDOMINIUM", "R2-WALK-UP", "C1-WALK-UP", "C2-WALK-UP",
                        "C3-WALK-UP", "C4-WALK-UP", "C5-WALK-UP", "C6-WALK-UP",
                        "C7-WALK-UP", "C8-WALK-UP", "D0-ELEVATOR", "D1-ELEVATOR",
                        "D2-ELEVATOR", "D3-ELEVATOR", "D4-ELEVATOR", "D5-ELEVATOR",
                        "D6-ELEVATOR", "D7-ELEVATOR", "D8-ELEVATOR", "D9-ELEVATOR")
PARK_TERMS = ("PARK", "PLAYGROUND", "GARDEN")

RULES: tuple[Rule, ...] = (
    Rule(1, "borough", VALUE, terms=BOROUGH_TERMS, name="detect_borough"),
    Rule(2, "neighborhood", VALUE, name="detect_neighborhood"),
    Rule(3, "city", VALUE, name="detect_city"),
    Rule(4, "cityAgency", VALUE, name="detect_city_agency"),
    Rule(5, "carMake", VALUE, name="detect_car_make"),
    Rule(6, "color", VALUE, name="detect_color"),
    Rule(7, "zip", REGEX, pattern=ZIP_PATTERN, name="detect_zip"),
    Rule(8, "phoneno", REGEX, pattern=PHONE_PATTERN, name="detect_phone"),
    Rule(9, "email", REGEX, pattern=EMAIL_PATTERN, name="detect_email"),
    Rule(10, "coordinate", REGEX, pattern=COORDINATE_PATTERN, name="detect_coordinate"),
    Rule(11, "address", REGEX, pattern=ADDRESS_PATTERN, name="detect_address"),
    Rule(12, "street", TOKEN, terms=STREET_TERMS, name="detect_street"),
    Rule(13, "subjects", VALUE, terms=SUBJECT_TERMS, name="detect_subject"),
    Rule(14, "website", REGEX, pattern=WEBSITE_PATTERN, name="detect_website"),
    Rule(15, "school", TOKEN, terms=SCHOOL_TERMS, name="detect_school"),
    Rule(16, "college", TOKEN, terms=COLLEGE_TERMS, name="detect_college"),
    Rule(17, "vehicleType", TOKEN, terms=VEHICLE_TYPE_TERMS, name="detect_vehicle_type"),
    Rule(18, "schoolLevel", TOKEN, terms=SCHOOL_LEVEL_TERMS, name="detect_school_level"),
    Rule(19, "businessName", TOKEN, terms=BUSINESS_TERMS, name="detect_business_name"),
    Rule(20, "buildingClassification", TOKEN, terms=BUILDING_CLASS_TERMS,
         name="detect_building_class"),
    Rule(21, "park", TOKEN, terms=PARK_TERMS, upper_first=True, name="detect_park"),
    Rule(22, "personName", REGEX, pattern=PERSON_NAME_PATTERN, name="detect_person_name"),
)

#: Priority given to values no rule accepts.
OTHER_PRIORITY = 99

#: Order in which tied label counts are ranked when picking dominant labels.
LABEL_TIE_ORDER = ("personName", "businessName", "phoneno", "address", "street", "city",
                   "neighborhood", "coordinate", "zip", "borough", "school", "color",
                   "carMake", "cityAgency", "subjects", "schoolLevel", "college", "website",
                   "buildingClassification", "vehicleType", "park", "email")

RULES_BY_NAME = {r.name: r for r in RULES}


def anchored(pattern: str) -> str:
    """Java regex for a whole-value match with Python ``re.match``/``$`` rules.

    ``(?U)`` makes ``\\d``, ``\\w``, ``\\s`` Unicode classes and ``(?d)`` makes
    the line feed the only line terminator, so ``.`` excludes only it and
    ``$`` also matches before one final line feed.
    """
    return f"(?dU)^(?:{pattern})$"
