"""hirescope: Spark jobs that clean a scraped job-posting feed, load it into audited
warehouse tables and report skill demand, pay and data quality."""
