-- Catalog rows of one workspace, repair columns, as stored.
-- Parameters: {workspace_id}.
SELECT workspace_id, file_id, document_id, file_type, filename, location FROM file_catalog WHERE workspace_id = {workspace_id}
