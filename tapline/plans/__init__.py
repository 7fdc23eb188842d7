"""Complete jobs and reports over the landing, the API log and the run history."""
