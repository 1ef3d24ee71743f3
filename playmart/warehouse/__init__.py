"""Table definitions, column validation rules and the warehouse storage layer."""
