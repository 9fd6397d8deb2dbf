-- Records set aside with their failing source fields.
-- starts with: enrollments
)
SELECT entity, record_key, reasons FROM quarantine
