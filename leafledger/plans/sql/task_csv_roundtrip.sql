SELECT id_tarea, id_lote, id_personal, descripcion, fecha FROM tarea
