"""Jobs of the enrichment workload, each a function of (spark, tables_dir)."""

# Base URL of the profile and echo service the bundled jobs call.  Hosts under
# the reserved .test domain are answered in process by rowcall.testing.
SERVICE_URL = "http://api.test"
