-- include: _base
-- include: _change_ctes
