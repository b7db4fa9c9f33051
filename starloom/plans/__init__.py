"""The warehouse's tables as lazy DataFrame plans: nothing here reads a path or starts a job."""
