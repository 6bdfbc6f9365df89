"""Code lists of the grid data feed."""

# Regions the grid feed serves: countries, market areas and control zones.
ALLOWED_REGIONS = ["DE", "AT", "LU", "DE-LU", "DE-AT-LU",
                   "50Hertz", "Amprion", "TenneT", "TransnetBW", "APG", "Creos"]

# Resolutions the grid feed serves.
ALLOWED_RESOLUTIONS = ["quarterhour", "hour", "day", "week", "month", "year"]

# Series kinds in the series code list.
KIND_GENERATION = "generation"

# Time zone of the household calendar (month, day, hour of a reading).
HOME_TZ = "Europe/Berlin"

# Power a charging electric vehicle draws, in kW.
EV_CHARGER_KW = 11.0

# Open end of a validity range in the factor history.
OPEN_END = "9999-01-01"
