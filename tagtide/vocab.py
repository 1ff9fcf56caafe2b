"""Fixed vocabularies: missing-value markers and the default tag groups.

The tag groups are defaults for callers that have no ``tag_groups`` table; jobs
that receive one use its rows instead.
"""

# Field texts that count as a missing value when cleaning statistics, matched
# case-sensitively (the empty string counts too). These are the default markers of
# the common CSV tooling the statistics were first cleaned with.
NA_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Default tag groups, each a requested tag list in request order.
CORE_LANGUAGES = ("python", "java", "javascript", "php", "c#")
FRONTEND_FRAMEWORKS = ("reactjs", "angularjs", "vue.js")
MOBILE_ECOSYSTEM = ("android", "ios", "kotlin", "swift", "flutter")
ML_FRAMEWORKS = ("tensorflow", "keras", "pytorch", "scikit-learn")
TF_VS_PT = ("tensorflow", "pytorch")

AI_GROUP_NAMES = ("ai_core", "ai_python_stack", "ai_llm")

# Default cleaning thresholds: years kept (both ends included) and the smallest count.
YEAR_MIN = 2008
YEAR_MAX = 2024
MIN_COUNT = 10

# Default number of tags kept per year in a leaderboard.
TOP_K = 20
