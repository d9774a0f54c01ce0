SELECT * FROM imported_legs
