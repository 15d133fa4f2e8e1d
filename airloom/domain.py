"""Domain constants for the study: measures, region codes and special-case communes."""

PANEL_KEY = ("ninsee", "obs_date")

# Daily pollution indices, used as the targets of every model.
OUTCOMES = ("no2", "o3", "pm10")

# Daily weather variables, in the order the weather service returns them.
WEATHER_MEASURES = (
    "temperature_2m_mean",
    "temperature_2m_max",
    "temperature_2m_min",
    "daylight_duration",
    "sunshine_duration",
    "precipitation_sum",
    "rain_sum",
    "snowfall_sum",
    "wind_speed_10m_max",
    "wind_gusts_10m_max",
    "wind_direction_10m_dominant",
)

DAILY_MEASURES = OUTCOMES + WEATHER_MEASURES

# Departments in the region. Each commune code is prefixed with its department code.
REGION_DEPARTMENTS = ("75", "77", "78", "91", "92", "93", "94", "95")

# Codes the feed uses for region-level and department-level totals.
AREA_TOTAL_CODES = ("0", *REGION_DEPARTMENTS)

# Commune code for Paris. Readings are per district, but statistics are only available at city level.
CITY = "75056"
CITY_DISTRICT_COUNT = 20

# Communes with too many missing statistics for imputation to be meaningful.
UNDOCUMENTED_COMMUNES = ("93059", "95282")

# Sentinel value for missing land data in the published panel and feature table.
LAND_SENTINEL = 777.0
