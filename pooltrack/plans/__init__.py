"""End-to-end report jobs. Each public function takes a session and the
folder holding the landed tables and returns a DataFrame; the
DataFrame-level functions they wrap take and return DataFrames only."""
